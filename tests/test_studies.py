"""Studies learn nothing from the rows they are tested on."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from tessera.plans.common import complete_rows, labelled_enrollments, load_roles, with_split
from tessera.plans.workflows import encoded_and_scaled


def test_holdout_labels_change_no_feature(spark, sf_small, scratch):
    roles = load_roles(spark, sf_small)
    rows = with_split(complete_rows(labelled_enrollments(spark, sf_small), roles.numeric))
    train, holdout = rows.filter("split = 'train'"), rows.filter("split = 'holdout'")

    def features(tested, name: str) -> list:
        names, _, _, _, unseen = encoded_and_scaled(spark, roles, train, tested, f"{scratch}/{name}")
        return unseen.select("id", *[F.round(c, 6).alias(c) for c in names]).orderBy("id").collect()

    # All holdout labels are made up for the test.
    assert features(holdout, "one") == features(holdout.withColumn("label", F.lit("Dropout")), "two")
