"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on
small made-up rows that include nulls, empty and repeated texts."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from nodeloom.llm import (
    components, language_id, lm_scoring, mixing, packing, posting_lists, quality, recurrent, repeats, similar_texts,
    url_filter, warc)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Invented words, exact and near copies, a passage that many texts share, and odd cases."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("ab cdé".split(" ")) + draw.choice("xyzuo") for _ in range(draw.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(40)
    texts = [text(draw.randint(1, 150)) for _ in range(60)]
    texts += [texts[3], texts[3] + " end", texts[4].replace(" ", "\n", 2)]
    texts += [text(9) + " " + passage + " " + text(7) for _ in range(12)]
    return texts + [None, "", " \n\t", "a", "A b", "é" * 300, "x " * 400, "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", 0)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """The same rows with repeated rows, repeated ids and missing ids."""
    more = [(None, "no id here " * 9, None, None, None), (None, None, None, None, None), (3, "another text", "en", "s1", 0)]
    return docs.union(docs.limit(5)).union(spark.createDataFrame(more, COLUMNS))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_packing_keeps_all_ids_and_needs_few_sequences(docs, empty):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 64).collect()
    expected = set()
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4")
        expected |= {(row.doc_id, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                     for at in range(0, len(ids), 64)}
    assert {tuple(r[:5]) for r in rows} == expected and len(rows) == len(expected)
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= packing.fewest_sequences(np.array([r.length for r in rows]), 64) + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_packing_keeps_ids_of_capitals_with_small_letters_beyond_latin():
    path = packing.default_tokenizer()
    tokenizer, words = Tokenizer.from_file(path), packing.WordTokenizer(open(path, encoding="utf-8").read())
    for code in range(0x21, 0x250):
        text = f"a{chr(code)}b {chr(code)}"
        assert words.ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, hex(code)


def test_copies_do_not_keep_a_language_from_being_learned(spark):
    frame = spark.range(40_000).selectExpr(
        "concat('some words ', if(id % 2 = 0, id % 10, id)) as text", "if(id % 2 = 0, 'copied', 'varied') as lang")
    assert language_id.fit_language_model(frame, 5).languages == ["copied", "varied"]


def test_language_model_tells_held_out_texts_apart(spark, empty):
    draw = random.Random(2)
    make = lambda letters: "".join(draw.choice(letters) for _ in range(80))
    rows = [(i, make("abcde  " if i % 2 else "vwxyz  "), "one" if i % 2 else "two", "", 0) for i in range(120)]
    frame = spark.createDataFrame(rows + [(900, None, "one", "", 0), (901, "12 !", None, "", 0)], COLUMNS)
    model = language_id.fit_language_model(frame.filter("doc_id < 80"))
    found = {r.doc_id: r for r in language_id.predict_languages(frame, model).collect()}
    assert all(found[i].lang_pred == rows[i][2] and 0 <= found[i].score <= 1 for i in range(80, 120))
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert language_id.predict_languages(frame, language_id.fit_language_model(empty)).first().lang_pred == "und"


def test_quality_counts(docs, empty):
    for row in quality.rule_counts(docs).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    assert quality.judge_quality(docs, docs.limit(0)).filter("kept != (not base_failed)").count() == 0
    assert quality.judge_quality(empty, empty).count() == 0


def test_quality_rejects_held_out_bad_documents(spark):
    """Texts are made up: every third one has insults among its words, and all have the same other words."""
    draw = random.Random(4)
    usual, insults = [f"word{i}" for i in range(60)], ["madeupinsult", "madeupslur", "madeupcurse"]
    rows = [(i, " ".join(draw.choice(insults if i % 3 == 0 and draw.random() < 0.1 else usual) for _ in range(90)))
            for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = frame.filter("doc_id < 600")
    judged = quality.judge_quality(frame, labelled.filter("doc_id % 3 > 0"), labelled.filter("doc_id % 3 = 0"))
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert sum(kept[i] for i in range(600, 900) if i % 3) >= 190
    assert sum(kept[i] for i in range(600, 900, 3)) <= 5


@pytest.mark.parametrize("part_chars", [7, 1 << 20])
def test_archive_round_trip(spark, tmp_path, part_chars):
    payloads = ["a\r\n", "a\r\n\r\n", "\r\n\r\nWARC/1.1\r\n", "é" * 50, "same" * 9, "same" * 9, None, "", "\n"]
    pages = spark.createDataFrame(list(enumerate(["http://a\r\nb"] * 9)), "page_id long, url string").join(
        spark.createDataFrame(list(enumerate(payloads)), "page_id long, html string"), "page_id")
    path = str(tmp_path / "archive")
    warc.write_archive(pages, path, part_chars)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((p or "").encode()) for i, p in enumerate(payloads)}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {4: 5, 6: 7}


def test_mix_reaches_its_targets(docs, odd_docs, empty):
    rows = mixing.mix_counts(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_counts(docs.repartition(5)).collect())
    taken, targets = Counter(), {}
    for row in rows:
        taken[row.source_size, row.target] += row.taken
        assert row.taken <= 2 * row.size
    assert all(abs(n - target) <= 0.1 * target + 5 for (_, target), n in taken.items())
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_counts(odd_docs).count() == odd_docs.count()
    assert mixing.mix_counts(empty).count() == 0


def test_urls_follow_the_longest_rule(spark):
    cases = {"http://example.com": None, "HTTPS://WWW.Example.COM/en/x?y": "www.example.com/en/", "x://a.net/fr/": "net/fr/",
             "x://xnet/es/": None, "x://b.example.com/en/1": "example.com/en/", "x://com/": "com/", "no scheme": None, None: None}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    assert [found[i].rule for i in range(len(cases))] == list(cases.values())
    assert found[2].verdict == "block" and found[6].verdict == "allow" and found[7].host == ""


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(3000).selectExpr("cast(id as string) as key")
    cascade = url_filter.build_cascade(keys.filter("key % 50 = 0"), keys)
    assert {int(r.key) for r in keys.filter(cascade.lists("key")).collect()} == set(range(0, 3000, 50))


def test_repeats_match_brute_force(docs, odd_docs, empty):
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        expected[row.doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == expected
    assert repeats.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeats.remove_repeats(empty).count() == 0


def test_texts_lose_repeats_in_one_python_step(docs, capsys):
    cut = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    expected = {i: bytes(r.kept).decode("utf-8", "ignore") if r.n_removed else r.text
                for i, r in cut.items() if not r.n_removed or r.n_removed < r.n_bytes}
    left = repeats.without_repeats(docs)
    assert {r.doc_id: r.text for r in left.collect()} == expected
    assert any(r.n_removed for r in cut.values()) and left.columns == docs.columns
    capsys.readouterr()
    left.explain()
    plan = capsys.readouterr().out
    # Each further step would keep a process of its own, with its memory.
    assert "MapInArrow" in plan and "EvalPython" not in plan


def test_document_scores(docs, empty):
    training = docs.filter("doc_id % 3 != 0")
    tokens = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(counts.values()) + len(counts) + 1
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in lm_scoring.score_documents(docs.select("doc_id", "text"), training).collect():
        words = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in words))
        assert row.score < 0
    assert lm_scoring.score_documents(empty.select("doc_id", "text"), empty).count() == 0


def test_recurrent_model_learns_an_order():
    text = np.array([2, 3, 4, 5] * 20 + [recurrent.START])
    counts = np.bincount(np.tile(text, 60), minlength=recurrent.WORDS)
    untrained, trained = recurrent.RecurrentModel.start(counts), recurrent.train([text] * 2000, counts)
    begins = np.array([0, len(text)])
    assert trained.score(text, begins)[0] > untrained.score(text, begins)[0] / 4


def test_recurrent_model_learns_from_every_document(spark):
    """Copies of a text whose hash comes first don't keep the order of another text's words from being learned."""
    common, rare = "a b c d", "e f g h i j k l " * 20
    rows = spark.range(6000).selectExpr(f"if(id % 30 = 0, '{rare}', '{common}') as text").repartition(3)
    assert rows.orderBy(F.xxhash64("text")).first().text == common
    table = lm_scoring.WordTable.collect(lm_scoring.count_words(rows))
    untrained, trained = recurrent.RecurrentModel.start(table.model_counts()), lm_scoring.fit(rows, table)
    _, words, begins = next(lm_scoring._tokens(pa.record_batch({"text": pa.array([rare])})))
    numbers = table.find(words)[1]
    assert trained.score(numbers, begins)[0] > untrained.score(numbers, begins)[0] / 4


def test_recurrent_model_learns_from_many_small_files(spark):
    """Texts that lie in many files are learned by few tasks, as the average of many short lessons teaches little."""
    text = "a b c d e f g h " * 5
    rows = spark.range(3000).selectExpr(f"'{text}' as text").repartition(40)
    table = lm_scoring.WordTable.collect(lm_scoring.count_words(rows))
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "100000")
    try:
        trained = lm_scoring.fit(rows, table)
    finally:
        spark.conf.set(name, before)
    _, words, begins = next(lm_scoring._tokens(pa.record_batch({"text": pa.array([text])})))
    assert trained.score(table.find(words)[1], begins)[0] > -len(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_match_brute_force(docs, odd_docs, empty, size, percent):
    sets = {}
    for row in docs.collect():
        words = WORD.findall((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar_texts.similar_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similar_texts.similar_groups(odd_docs, size, percent).count() == odd_docs.count()
    assert similar_texts.one_of_each_group(empty).count() == 0


def test_one_of_each_group_keeps_columns_of_any_name(spark):
    rows = [(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, None, 9), (3, "g h", None)]
    kept = similar_texts.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, number long"))
    assert kept.columns == ["doc_id", "text", "number"]
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[3]}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_stretch(percent):
    draw = np.random.default_rng(7)
    for n in [*range(1, 60), 200, 1_000, 5_000]:
        for _ in range(20):
            # As many shingles as possible differ: some are missing on either side.
            lost = draw.integers(0, n - -(-percent * n // 100) + 1)
            shared = n - lost
            added = max(0, 100 * shared // percent - n)
            values = np.unique(draw.integers(0, 2**64, n + added, dtype=np.uint64))
            draw.shuffle(values)
            one, other = np.sort(values[:n]), np.sort(np.concatenate([values[:shared], values[n:]]))
            assert 100 * shared >= percent * len(values)
            keys = [similar_texts.stretch_keys(x, percent) for x in (one, other)]
            assert len(np.intersect1d(*keys))


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id + 1 as a", "id as b").union(spark.createDataFrame([(90, 80)], "a long, b long"))
    found = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert found == dict.fromkeys(range(61), 0) | {80: 80, 90: 80}


def test_posting_lists_find_the_nearest(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((400, 8)) * draw.uniform(0.5, 2, (400, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = posting_lists.search(frame).collect()
    assert {r.query_id for r in found} == set(range(0, 400, 20))
    hits = 0
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(400), -np.round(scores, 9)))[:20].tolist())
        hits += len(best & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 400
    assert posting_lists.search(frame.limit(0)).count() == 0


def test_a_written_step_leaves_no_shuffle_files(spark):
    import time

    from nodeloom.llm.tables import written

    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffled()
    written(spark.range(1000).groupBy("id").count(), "counts")
    for _ in range(50):
        left = shuffled() - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
