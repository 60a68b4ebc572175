"""The corpus pipeline on small invented documents: each stage acts on what the last one kept."""

from collections import Counter

from corpus_pipeline import STAGES, run, source_mix

from .corpus import DOCS, words


def test_stages(spark, tmp_path):
    text = lambda seed: " ".join(words(seed, 300, 9000))
    rows = [(i, text(i), "en", f"s{i % 2}", 1) for i in range(20)]
    rows += [(50, text(3), "en", "s0", 1), (51, "too short", "en", "s0", 1), (52, None, None, None, None), (53, text(77), "en", "s1", 1), (54, text(54) + " password=abcdef0123456789", "en", "s1", 1)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(text(77).split()[:40]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.collect()})
    assert [before - after for before, after in zip([{r[0] for r in rows}, *left], left)] == [{51, 52}, {50}, {53}, set()]
    assert docs.where("doc_id = 54").first().text.endswith(" <secret>")
    mixed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= left[-1] and {r.copies for r in mixed} <= {1, 2}


def test_every_row_has_one_place_in_the_mix(spark, tmp_path):
    """Ids that are missing, or that several texts share, through all stages; equal rows through the last."""
    text = lambda seed: " ".join(words(seed, 300, 9000))
    rows = [(None if i % 3 == 0 else i % 3, text(i), "en", f"s{i % 2}", 1) for i in range(60)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text(777))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    repeated = spark.createDataFrame(rows + rows[:20] * 3, DOCS)
    for mixed, given in (run(spark, str(tmp_path)), rows), (source_mix(spark, repeated, str(tmp_path)), rows + rows[:20] * 3):
        got, times = mixed.collect(), Counter((r[0], r[1]) for r in given)
        assert all(n <= times[key] for key, n in Counter((r.doc_id, r.text) for r in got).items())
        assert {r.doc_id for r in got} == {None, 1, 2}
        # 1.5 times the input is shared 3 to 1; the first source stops at two copies of each row. Off by a document or so.
        size = Counter()
        for r in given:
            size[r[3]] += 300
        taken = Counter()
        for r in got:
            taken[r.source] += 300 * r.copies
        total = 1.5 * sum(size.values())
        first = min(2 * size["s0"], total * 3 / 4)
        assert abs(taken["s0"] - first) <= 300 and abs(taken["s1"] - (total - first)) <= 300
