"""Operators over whole corpora against plain Python versions. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crease.llm import components, near_copies
from crease.llm.near_copies import near_copy_groups
from crease.llm.nearest import nearest
from crease.llm.repeated_passages import without_repeats
from crease.llm.storage import stored
from crease.llm.token_counts import stored_counts, token_counts, tokenizer_version
from crease.llm.token_files import read_token_files, write_token_files
from crease.llm.wavelet import TokenFile, pack
from test_plans import plan_of


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def _documents(spark, rows):
    """With columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("x") for c in ("id", "key", "digest", "cluster", "begin")}).repartition(5)


def test_repeated_windows_go_and_first_ones_stay(spark):
    r = random.Random(3)
    rows = [(i, " ".join(r.choice("abc") for _ in range(r.randint(0, 60)))) for i in range(200)] + [(900, None), (901, "")]
    seen, expected = set(), {}
    for key, text in rows:
        words, gone = _words(text), set()
        for i in range(len(words) - 4):
            window = tuple(words[i : i + 5])
            if window in seen:
                gone |= set(range(i, i + 5))
            seen.add(window)
        expected[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {x[0]: tuple(x[1:]) for x in without_repeats(_documents(spark, rows), 5).collect()} == expected
    assert without_repeats(_documents(spark, rows).limit(0)).count() == 0


def test_near_copies_equal_all_pairs(spark):
    r = random.Random(3)
    rows = []
    for _ in range(12):
        base = [f"W{r.randint(0, 400)}" for _ in range(r.randint(1, 150))]
        for _ in range(r.randint(1, 20)):
            own = list(base)
            for _ in range(r.randint(0, max(1, len(own) // 25))):
                own[r.randrange(len(own))] = f"w{r.randint(0, 400)}"
            rows.append((len(rows) * 7 % 1009, " ".join(own)))
    rows += [(2001, None), (2002, ""), (2003, " \n")]
    sets = {}
    for key, text in rows:
        words = _words((text or "").lower())
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    component = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((component[a], component[b]))
                component = {k: low if c == high else c for k, c in component.items()}
    got = near_copy_groups(_documents(spark, rows), 3, 85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == {k: (len(s), component[k]) for k, s in sets.items()}


def test_texts_that_only_share_values_are_not_compared_exactly(spark, monkeypatch):
    # Every two texts share one of their nine segments, so most coordinates collide with some text's,
    # but few with those of any one text.
    segment = lambda a, b: " ".join(f"w{min(a, b)}x{max(a, b)}x{n}" for n in range(20))
    rows = [(i, " ".join(segment(i, j) for j in range(10) if j != i)) for i in range(10)]
    rows += [(20, rows[0][1] + " one more"), (21, rows[1][1] + " one more")]
    compared, whole = [], near_copies._linked_in_blocks
    monkeypatch.setattr(near_copies, "_linked_in_blocks", lambda texts, *a: compared.append(texts.count()) or whole(texts, *a))
    got = near_copy_groups(_documents(spark, rows), 3, 85).collect()
    assert {x.doc_id: x.component_id for x in got} == {**{i: i for i in range(10)}, 20: 0, 21: 1} and compared == [0]


def test_near_copies_gather_no_table_on_the_driver(spark, monkeypatch):
    rows = [(i, " ".join(f"w{i % 4 + n}" for n in range(90)) + " end" * (i % 3)) for i in range(12)]
    plans = []
    for module in (near_copies, components):
        monkeypatch.setattr(module, "stored", lambda df, name: plans.append(plan_of(df)) or stored(df, name))
    plans.append(plan_of(near_copy_groups(_documents(spark, rows), 3, 85)))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_groups_around_their_smallest_node_take_one_round(spark, monkeypatch):
    links = [(a, b) for a in (1, 100, 200) for b in range(a + 1, a + 9)] + [(5, 5), (None, 3), (2, 1)]
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or stored(df, name))
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(b, a) for a in (1, 100, 200) for b in range(a, a + 9)] and len(written) == 1


def test_components_of_long_chains_and_no_links(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert sorted(map(tuple, components.components(chain).collect())) == [(i, 0) for i in range(60)]
    assert components.components(chain.limit(0)).count() == 0


def test_nearest_equals_all_pairs_with_ties(spark):
    r = np.random.default_rng(5)
    vectors = np.round(r.normal(0, 0.3, (300, 6)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (None, [1.0] * 6), rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:10]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    got = nearest(df, df.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == expected
    few = df.where("vec_id < 3")
    assert nearest(few, few).count() == 6
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_nearest_keeps_all_of_scores_that_lie_close_together(spark):
    r = np.random.default_rng(9)
    whole = np.stack([r.permutation(1000), np.full(1000, 1000)], axis=1)
    df = spark.createDataFrame([(i, [float(x) / 1024 for x in v]) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    asked = [(2000 + n, [n / 1024, 1.0]) for n in range(1, 21)]
    got = nearest(df, spark.createDataFrame(asked, "vec_id long, embedding array<double>"))
    expected = []
    for n in range(1, 21):
        best = sorted((-int(whole[i] @ (n, 1024)), i) for i in range(1000))[:10]
        expected += [(2000 + n, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == expected


def test_nearest_meets_all_blocks_in_one_pass(spark, monkeypatch):
    """Many small blocks, many equal vectors, and no further jobs to narrow the scores down."""
    for name, size in (("BLOCK_VECTORS", 40), ("BLOCK_QUERIES", 4), ("COLUMNS", 16)):
        monkeypatch.setattr(f"crease.llm.nearest.{name}", size, raising=False)
    r = np.random.default_rng(3)
    whole = r.integers(-3000, 3000, (400, 5))
    whole[100:250] = whole[100]
    df = spark.createDataFrame([(i, [float(x) / 1024 for x in v]) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("nearest", "nearest")
    try:
        got = nearest(df, df.where("vec_id % 20 = 0")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = []
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:10]
        expected += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("nearest")) < 12


ODD_TEXTS = ["", "a  b", "\n\n", "Tab\there", "<|endoftext|> x", "é漢 😀\nq", "a b", None, " lead", "The cat sat. The cat sat.", "It's 12,5%\n- no"]


def test_token_counts_equal_the_library_and_are_kept(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = _documents(spark, list(enumerate(ODD_TEXTS * 2)))
    for _ in range(2):
        got = {x.doc_id: (x.n_bytes, x.n_tokens) for x in token_counts(docs, path, f"file://{tmp_path}/cache").collect()}
        assert got == {
            i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS * 2)
        }
    folder = f"file://{tmp_path}/cache/{tokenizer_version(path)}"
    assert spark.read.parquet(folder).count() == stored_counts(spark, folder).count()


def test_token_files_hold_the_library_ids_in_key_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    folder = f"file://{tmp_path}/ids"
    files = stored(write_token_files(_documents(spark, list(enumerate(ODD_TEXTS * 3))), path, folder), "token_file_test")
    start = 0
    for i, row in enumerate(read_token_files(files, folder).orderBy("key").collect()):
        ids = np.array([*library.encode((ODD_TEXTS * 3)[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_file_answers_without_restoring(tmp_path):
    ids = np.random.default_rng(1).integers(0, 70, 3000).astype(np.uint32) ** 2
    stored_ids = TokenFile(pack(ids, np.array([1000, 0, 2000])))
    assert (stored_ids.ids() == ids).all() and stored_ids.lengths.tolist() == [1000, 0, 2000]
    for token in (0, 1, 25, 69 * 69, 7, 1 << 20):
        places = np.flatnonzero(ids == token)
        assert stored_ids.count(token) == len(places)
        assert stored_ids.count(token, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert [stored_ids.find(token, n) for n in range(len(places) + 1)] == [*places, -1]
    assert [stored_ids.token(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert len(TokenFile(pack(ids[:0], np.array([0]))).ids()) == 0


def test_pipeline_keeps_one_clean_copy_and_masks(spark, tmp_path):
    r = random.Random(6)
    text = lambda: " ".join("".join(r.choice("abcdeinost") for _ in range(r.randint(2, 8))) for _ in range(60))
    item, copy = text(), text()
    rows = [(i, text()) for i in range(30)] + [(40, copy), (41, copy), (42, copy + " end"), (50, text() + " " + item), (60, None), (61, "12")]
    rows += [(70, text() + " write a.b@c.de")]
    docs = spark.createDataFrame([(k, t, "xx", "web", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), f"pipeline_test_{name.replace(' ', '_')}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {x.doc_id: x for x in docs.collect()}
    assert sorted(left) == [*range(30), 40, 70]
    assert left[70].text.endswith(" write [email]") and left[70].n_chars == len(left[70].text)
    assert left[0].text == rows[0][1]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert last.where(F.size("ids") > 0).count() == 32
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
