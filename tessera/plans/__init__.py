"""Jobs over the student intake tables, one function per job.

Each job takes a SparkSession and the folder holding the intake tables and
returns a DataFrame.
"""
