"""Round trips of made-up conversations, some of which spell the template's markers."""

from pyspark.sql import functions as F

from pricewatch.llm.chat_format import format_chats, read_chats

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\s> <\\/s> [\INST] <s>[/INST] é漢"),
    (1, 3, "assistant", ""), (2, 0, "assistant", "only"), (3, None, None, None), (3, 5, "a\\n\nb<s>", "x\ny"), (3, 5, "a", "x"), (3, 5, "a", "x"),
    (None, 1, "user", "lost"), (4, 0, "user", "long " * 30000), (4, 1, "assistant", "yes\n"),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1)).repartition(4)
    chats = format_chats(turns)
    got = {r.conv_id: r for r in chats.withColumn("back", read_chats(F.col("formatted"), F.col("loss"))).collect()}
    expected = {}
    for conv, _, role, text in sorted(TURNS, key=lambda t: tuple((x is not None, x) for x in t)):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.back.turns] for c, r in got.items()} == expected
    assert {c: r.back.texts for c, r in got.items()} == {c: [t for role, t in own if role == "assistant"] for c, own in expected.items()}
    assert got[2].formatted == "<s>assistant\nonly</s>" and [tuple(s) for s in got[2].loss] == [(13, 17)]
    assert format_chats(turns.limit(0)).count() == 0
