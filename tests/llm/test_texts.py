"""The text operators against plain versions, on small rows with odd cases.

All texts, chat turns, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, components, decontaminate, exact, language, lm, packing, personal, simhash, tokens, toxicity
from tessera.llm.text import tokenizer_path

SCHEMA = "doc_id long, text string, keep_id string, row string"  # with columns named like the operators' own
WORDS = "the of and river stone cloud window garden letter silver morning seven paper winter bridge".split()


def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x", None) for i, text in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(4)
    long = " ".join(rng.choices(WORDS, k=9000))
    return docs(spark, [(1, None), (2, ""), (3, " \t\n"), (4, "One two  three"), (5, "One two\nthree"), (6, "one two three"), (7, long),
                        (8, long + " end"), (8, long + " end"), (9, "é 中 x <|endoftext|> </s>"), (10, "x" * 40_000)])


@pytest.fixture(scope="module")
def nothing(spark):
    return docs(spark, [])


def test_spliced_token_counts_equal_direct_ones():
    counter = tokens.PieceCounter(tokenizer_path("piece_bpe_32k.model"), chunk=64, overlap=8)
    rng = random.Random(1)
    parts = ["the ", "a", "  ", "\n", "é", "中", "x" * 9, "ing", "</s>", "▁", "\U0001f600", "    "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(600)] + ["".join(rng.choices("abcdeth", k=500)) for _ in range(100)]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_long_unbroken_texts_take_a_few_times_the_direct_way():
    counter = tokens.PieceCounter(tokenizer_path("piece_bpe_32k.model"))
    text = "".join(random.Random(5).choices("acgt", k=400_000))
    start = time.process_time()
    want = len(counter.model.encode(text))
    direct = time.process_time() - start
    assert counter.count([text]) == [want] and time.process_time() - start - direct < 12 * direct + 1


def test_token_counts_of_odd_rows(odd, nothing):
    got = sorted(tuple(r) for r in tokens.count_tokens(odd, tokenizer_path("piece_bpe_32k.model")).collect())
    assert len(got) == 11 and got[0] == (1, 0, 0, False) and got[6][3]
    assert tokens.count_tokens(nothing, tokenizer_path("piece_bpe_32k.model")).count() == 0


def test_exact_duplicates_equal_a_plain_grouping(odd, nothing):
    rows = [(r.doc_id, re.sub(r"[ \t-\r]+", " ", r.text or "")) for r in odd.collect()]
    groups = {text: [i for i, other in rows if other == text] for _, text in rows}
    want = sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    for size in (1, 50_000):
        assert sorted(tuple(r) for r in exact.exact_duplicates(odd, bucket_addresses=size).collect()) == want
    assert sorted(r.doc_id for r in exact.one_of_each(odd).collect()) == [1, 3, 4, 6, 7, 8, 9, 10]
    assert exact.exact_duplicates(nothing).count() == 0


def test_texts_with_one_address_are_chained_and_told_apart(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "c"), (5, "b"), (None, "c"), (6, "d")]
    got = exact.exact_duplicates(docs(spark, rows), address=lambda text: F.when(text == "d", F.lit(-1)).otherwise(F.lit(7)).cast("long"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got.collect()} == {1: (1, 2), 2: (2, 2), 3: (1, 2), 4: (4, 2), 5: (2, 2), None: (4, 2), 6: (6, 1)}


def test_the_directory_splits_full_buckets_only(spark):
    crowded = [(1 << 62) + i * (1 << 50) for i in range(200)] + [-i * (1 << 57) - 1 for i in range(40)]
    slots, bits = exact.directory(spark.createDataFrame([(a,) for a in crowded], "address long"), 64)
    leads = {r.slot: r.bucket for r in slots.collect()}
    buckets = Counter(leads[(a % (1 << 64)) >> 64 - bits] for a in crowded)
    assert len(leads) == len({(a % (1 << 64)) >> 64 - bits for a in crowded}) and buckets[3] == 40
    for bucket, held in buckets.items():  # each is a prefix of its addresses, and full only if no bit is left
        length = bucket.bit_length() - 1
        assert all((1 << length) + ((a % (1 << 64)) >> 64 - length) == bucket for a in crowded if leads[(a % (1 << 64)) >> 64 - bits] == bucket)
        assert held <= 64 or length == bits


def test_exact_copies_go_by_key_and_text(spark):
    rows = [(None, "a"), (None, "b"), (None, "b"), (None, "c"), (1, "c"), (2, "c"), (2, "d"), (2, "e"), (2, "e")]
    left = exact.one_of_each(docs(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (2, "e")]


def test_fingerprint_links_equal_brute_force():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    noise = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 2)).astype(np.uint64), axis=1)
    values = np.unique(np.r_[centre[rng.integers(0, 6, 3000)] ^ noise, rng.integers(0, 1 << 63, 500, dtype=np.uint64)])
    def groups(pairs):
        root = list(range(len(values)))
        def find(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i
        for a, b in pairs:
            root[find(int(a))] = find(int(b))
        return len({find(i) for i in range(len(values))})
    brute = [(i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3)]
    found = np.concatenate(simhash.linked_groups(values))
    assert (np.bitwise_count(values[found[:, 0]] ^ values[found[:, 1]]) <= 3).all() and groups(found) == groups(brute)


def test_near_duplicates_of_odd_rows(odd, nothing):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert got[1] == got[2] == got[3] == ("0" * 16, 1) and got[4][1] == got[6][1] == 4 and got[8][1] == 7
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.one_of_each(odd).count() == 5


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got[i] for i in range(41)} == {0} and {got[i] for i in range(100, 160)} == {100}


def test_passages_survive_replaced_words(spark, nothing):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    item = [word() for _ in range(40)]
    changed = [word() if i % 9 == 4 else w for i, w in enumerate(item)]
    around = lambda middle: " ".join([*(word() for _ in range(50)), *middle, *(word() for _ in range(50))])
    table = docs(spark, [(1, around(item)), (2, around(changed).upper()), (3, around(item[:8])), (4, around([])), (5, None)])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.n_words) for r in decontaminate.find_passages(table, benchmark).collect()}
    assert got.keys() == {1, 2} and got[1] == (1, 40) and got[2][1] >= 13
    assert [r.doc_id for r in decontaminate.without_passages(table, benchmark).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontaminate.find_passages(nothing, benchmark).count() == 0


def test_passages_equal_a_comparison_at_every_place(spark):
    rng, masked = random.Random(12), np.random.default_rng(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(rng.randint(13, 40))] for _ in range(12)]
    texts = []
    for i in range(150):
        change = masked.uniform(0, 0.25)
        passage = [word() if masked.random() < change else w for w in items[i % 12][:rng.randint(10, 40)]]
        texts.append([*(word() for _ in range(rng.randint(0, 30))), *passage, *(word() for _ in range(rng.randint(0, 30)))])
    hashed = [decontaminate.word_hashes(" ".join(words)) for words in items]
    def share_a_passage(words, item):
        return any(decontaminate.longest_overlap(words[max(0, at):at + len(item)], item[max(0, -at):len(words) - at], 13, 0.8)[0]
                   for at in range(-len(item) + 13, len(words) - 12))
    want = {(i, k) for i, words in enumerate(texts) for k, item in enumerate(hashed) if share_a_passage(decontaminate.word_hashes(" ".join(words)), item)}
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs(spark, [(i, " ".join(words)) for i, words in enumerate(texts)]), benchmark).collect()}
    assert len(want) > 80 and got <= want and len(got) >= 0.98 * len(want)


def test_short_items_are_found_whole(spark):
    benchmark = spark.createDataFrame([(1, "Which river is  the longest"), (2, "How many legs does a spider normally have"), (3, "yes or no")], "item_id long, text string")
    table = docs(spark, [(1, "he asked which river is the longest of all"), (2, "how many legs does a spider have normally"), (3, "which river is longest, yes or no"),
                         (4, "How many legs\ndoes a spider normally have"), (5, "which river is")])
    got = {(r.doc_id, r.item_id, r.n_words, r.share) for r in decontaminate.find_passages(table, benchmark).collect()}
    assert got == {(1, 1, 5, 1.0), (4, 2, 8, 1.0)}


def test_packing_is_gapless_and_cuts_only_long_documents(odd, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack(odd, path, rank_rows=3).toPandas()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 1024
    encode = Tokenizer.from_file(path).encode
    for r in odd.filter("doc_id <> 8").collect():
        ids = np.array([*encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = rows[rows.doc_id == r.doc_id].sort_values("piece")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == 1024).all()
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)]
    assert packing.pack(nothing, path).count() == 0


def test_plan_covers_all_lengths_near_the_lower_bound():
    counts = Counter(np.random.default_rng(1).integers(1, 700, 20_000).tolist())
    used = Counter()
    patterns = packing.plan(counts)
    for pattern, times in patterns:
        assert sum(pattern) <= 1024
        used.update({n: k * times for n, k in Counter(pattern).items()})
    assert used == counts
    assert sum(times for _, times in patterns) <= 1.02 * sum(n * k for n, k in counts.items()) / 1024 + 1


@pytest.mark.parametrize("counts, most", [({1: 2000}, 2), ({60: 100_000, 4: 10}, 5_884)])
def test_plan_fills_sequences_with_one_hot_short_length(counts, most):
    patterns = packing.plan(counts)
    used = Counter()
    for pattern, times in patterns:
        used.update({n: k * times for n, k in Counter(pattern).items()})
    assert used == counts and sum(times for _, times in patterns) <= most


def test_the_program_plans_most_of_a_few_hundred_pieces(monkeypatch):
    left = []
    best_fit = packing._best_fit
    monkeypatch.setattr(packing, "_best_fit", lambda pieces, size: left.append(pieces.total()) or best_fit(pieces, size))
    counts = Counter(np.random.default_rng(1).integers(50, 700, 300).tolist())
    made = packing._programmed(counts, 1024, packing.ROUNDS)
    assert left[0] < 100 and made.total() <= 1.02 * sum(n * k for n, k in counts.items()) / 1024 + 1


def test_very_long_white_space_is_packed(spark):
    rows = packing.pack(docs(spark, [(1, "a" + " " * 1_000_000 + "b")]), tokenizer_path("byte_bpe_50k.json")).toPandas()
    assert rows.length.sum() == 1_000_002 and rows.groupby("sequence_id").length.sum().max() <= 1024


def test_strict_personal_data_equals_plain_patterns():
    rng = random.Random(3)
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    def wanted(text):
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m.group())
                if (True, kind == 1 and all(int(p) <= 255 for p in m.group().split(".")), 13 <= len(digits) <= 19 and personal.passes_luhn(digits), 9 <= len(digits) <= 15)[kind]:
                    yield kind, *m.span()
    parts = ["1", "2", "23", ".", "-", " ", "@", "a", "b.c", "+", "(", ")", "4111111111111111", "0", "255", "é", "a@b.co", "12345"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 18)))
        assert personal.strict_spans(text) == list(wanted(text))


def test_personal_data_rows(spark, odd, nothing):
    got = personal.personal_data(docs(spark, [(1, "é ann@mail.example.com 10.0.0.1"), (2, None)])).orderBy("doc_id").collect()
    assert got[0].spans == "email:2:22,ip:23:31" and (got[0].n_email, got[0].n_ip, got[0].n_card) == (1, 1, 0) and got[1].spans == ""
    assert personal.personal_data(odd).count() == 11 and personal.personal_data(nothing).count() == 0


def test_fuzzy_lexicon_equals_edit_distance():
    lexicon = toxicity.FuzzyLexicon(["garden", "scum"], ["lowei"])
    one_edit = {"garden"[:i] + c + "garden"[j:] for i in range(7) for j in (i, i + 1) for c in ("", *"abcdefghijklmnopqrstuvwxyz")} - {"garden"}
    assert all(lexicon.edits(w) == 1 for w in one_edit) and lexicon.edits("garden") == lexicon.edits("loweixyz") == 0
    assert [lexicon.edits(w) for w in ("scam", "gxrdxn", "lowe", "", "gardening")] == [-1] * 5


def test_toxicity_learns_terms_misspellings_and_quotation(spark, nothing):
    rng = random.Random(5)
    texts = [(i, " ".join([*rng.choices(WORDS, k=30), *(["blockhead"] * (i % 4 == 0)), *rng.choices(WORDS, k=9)])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts] + [(999, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, texts), labels)
    tests = docs(spark, [(1, "you blockhead of the river"), (2, "the blokhead and stone"), (3, "the river and stone"), (4, None), (5, 'he said "blockhead" the word')])
    got = {r.doc_id: r.p for r in tests.select("doc_id", model.score(F.col("text")).alias("p")).collect()}
    assert model.terms == ["blockhead"] and got[1] > 0.5 > max(got[3], got[4]) and got[1] > got[2] > got[3] and got[1] > got[5]
    assert toxicity.fit(nothing, labels).terms == []


def test_toxicity_finds_misspelled_forms_of_a_stem_and_short_terms(spark):
    rng = random.Random(9)
    term = lambda i: [("blockhead", "blockheads")[i % 40 >= 28]] if i % 4 == 0 else ["oaf"] if i % 4 == 1 else []
    texts = [(i, " ".join([*rng.choices(WORDS, k=20), *term(i), *rng.choices(WORDS, k=9)])) for i in range(800)]
    model = toxicity.fit(docs(spark, texts), spark.createDataFrame([(i, int(i % 4 < 2)) for i, _ in texts], "doc_id long, toxic int"))
    lexicon = toxicity.FuzzyLexicon(model.terms, model.stems)
    assert model.stems and [lexicon.edits(w) for w in ("blockheads", "blokheads", "blokhead", "oaf", "river")] == [0, 1, 1, 0, -1]


def test_disguised_and_national_forms_are_added(spark):
    rng = random.Random(10)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"call +49 {number(3)} {number(7)} or write {rng.choice(WORDS)}@{rng.choice(WORDS)}.example today" for _ in range(150)]
    texts += [f"order {number(4)} {number(4)} {number(4)} {number(3)} was sent on 2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} with part {number(9)}" for _ in range(150)]
    texts += ["call (017) 555-7713 today", "write river (at) stone (dot) example today", "order 4111 1111 1111 1112 was sent", "part 27395915 is here"]
    got = {r.doc_id: r.spans for r in personal.personal_data(docs(spark, list(enumerate(texts)))).collect()}
    assert got[300] == "phone:5:19" and got[301] == "email:6:36" and got[302] == got[303] == ""


def test_rare_forms_are_learned_from_among_many_examples(spark):
    # Made up for the test: 12 examples of personal data among 200,000 spans that are none, and one span to judge.
    sort = F.when(F.col("id") < 12, 1).when(F.col("id") == 12, -1).otherwise(0)
    shape = F.array(F.lit(0.0), F.when(F.col("id") <= 12, 20.0).otherwise((F.col("id") % 9).cast("double")))
    spans = spark.range(200_000).select(F.col("id").alias("row"), F.lit(0).alias("kind"), F.lit(3).alias("start"), F.lit(9).alias("end"),
                                        sort.alias("example"), shape.alias("features"))
    assert [tuple(row) for row in personal.judged(spans).collect()] == [(12, 0, 3, 9)]


def test_every_example_counts_for_the_threshold(spark):
    # Made up for the test: one shape is personal data in 97 of 100 cases, too few for a precision of 0.99 whichever cases are looked at.
    rows = [(i, 0, 3, 9, int(i % 100 >= 3), [20.0]) for i in range(400)] + [(i, 0, 3, 9, 0, [1.0]) for i in range(400, 800)] + [(800, 0, 3, 9, -1, [20.0])]
    spans = spark.createDataFrame(rows, "row long, kind int, start int, end int, example int, features array<double>")
    assert [row.row for row in personal.judged(spans, 0.96).collect()] == [800]
    strict = personal.judged(spans, 0.98)
    assert strict is None or strict.count() == 0


def test_spelling_weights_learn_from_every_word(spark):
    rng = random.Random(12)
    words = sorted({"".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)})
    frame = spark.createDataFrame([(word,) for word in words], "word string")
    model = lm.train(frame.repartitionByRange(3, "word").sortWithinPartitions("word"))
    raw = [word.encode() for word in words]
    slopes, outcomes = model.lessons(raw)
    assert np.sum(model.climb(slopes) * slopes[..., -1]) / 2 < 0.1 * len(raw)  # what better weights could still gain, in nats
    assert outcomes[0].sum() == 8 * sum(len(word) + 1 for word in raw)


def test_scores_equal_plain_counts_and_prices_sum_to_one(spark, odd, nothing):
    held_out = F.col("doc_id") == 7
    got = sorted(lm.score(odd, held_out).collect(), key=lambda r: r.doc_id)
    split = [(r.doc_id, (r.text or "").encode().lower().split() + [b""]) for r in odd.orderBy("doc_id").collect()]
    counts = Counter(word for i, words in split if i != 7 for word in words)
    total = sum(counts.values())
    for row, (_, words) in zip(got, split):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert row.score < 0
    assert lm.score(nothing, held_out).count() == 0
    assert all(r.score < 0 and r.n_known == 0 for r in lm.score(odd, F.lit(True)).collect())  # nothing to learn from
    model = lm.BitModel.of(np.zeros((len(lm.ORDERS), 1 << lm.TABLE_BITS, 2), np.float32))
    lm.count_bits([b"ab", b"abc", b"b"], model.counts)
    one_letter = [b"", *(bytes([i]) for i in range(1, 256))]
    assert 0 < sum(10 ** model.log10(one_letter)) <= 1.0001


def test_scores_follow_the_order_of_words(spark):
    rng = random.Random(8)
    after = {word: rng.sample(WORDS, 2) for word in WORDS}
    def chain():
        words = [rng.choice(WORDS)]
        while len(words) < 40:
            words.append(rng.choice(after[words[-1]]))
        return words
    texts = [chain() for _ in range(300)]
    shuffled = [rng.sample(words, 40) for words in texts[:50]]
    table = docs(spark, [(i, " ".join(words)) for i, words in enumerate(texts + shuffled)])
    got = {r.doc_id: r for r in lm.score(table, (F.col("doc_id") < 50) | (F.col("doc_id") >= 300)).collect()}
    assert all(got[i].score > got[300 + i].score + 5 and got[i].base_score == pytest.approx(got[300 + i].base_score) for i in range(50))
    assert sum(got[i].score for i in range(50)) > 0.7 * sum(got[i].base_score for i in range(50))


def test_conversations_read_back(spark):
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|>"), (2, 0, "assistant", None), (2, None, None, "x"), (3, 0, "user", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_segments(chat.format_conversations(frame)).collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:2])
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].valid and not got[2].valid
    assert got[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest() and got[2].n_turns == 2
    assert chat.digest_segments(chat.format_conversations(frame.limit(0))).count() == 0


def test_escapes_are_reversible_and_leave_no_control_string():
    template, rng = chat.Template(), random.Random(2)
    parts = ["<", "\\", "|im_start|>", "</s>", "/s>", "[INST]", "INST]", "s>", "<|im_end|>", "\n", "a", "[", "/INST]"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        escaped = template.escape(text)
        assert template.unescape(escaped) == text and not any(mark in escaped for mark in template.controls)


def test_page_languages_use_text_markup_and_host(spark):
    rng = random.Random(6)
    known = {"en": "the and house with there".split(), "fr": "le une maison avec être".split()}
    texts = spark.createDataFrame([(lang, " ".join(rng.choices(words, k=40))) for lang, words in known.items() for _ in range(50)], "lang string, text string")
    page = lambda lang, mark: f'<html lang="{mark}"><script>the the</script><p>{" ".join(rng.choices(known[lang], k=30))}</p></html>'
    pages = [(i, f"https://a.site{i % 2}.example/x", page(("en", "fr")[i % 2], ("en", "fr")[i % 2])) for i in range(40)]
    pages += [(100, "https://a.site1.example/y", "<html></html>"), (101, None, None), (102, "https://a.site1.example/z", page("en", "fr"))]
    got = {r.page_id: r for r in language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), language.fit_letters(texts)).collect()}
    assert all(got[i].language == ("en", "fr")[i % 2] for i in range(40)) and len(got) == 43
    assert got[100].language == "fr" and got[102].text_language == "en"
