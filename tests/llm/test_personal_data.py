"""Known forms against plain patterns; the field on mentions that only repetition explains.

All addresses, numbers and cards here are made up for the test.
"""

import re
import time

from pyspark.sql import functions as F

from pricewatch.llm.personal_data import KINDS, MIN_PROBABILITY, find_personal_data, known_spans, learn_field, train
from pricewatch.llm.personal_data import _find as spans_of

from .corpus import DOCS, documents

TEXTS = [
    "a.b@c.de, x@y x@y.z_q@w.v.u é +1 (412) 555-1832.", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+49 30 1234567 +1 23 +(3) +12345678901234567", "@@ @a.b a@@b.c %@x.y", "1" * 4000 + ".1.1.1", "a@b.c@d.e", "٣.1.1.1 +٣٣", "x" * 5000 + "@" + "y" * 5000,
]


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, right) in enumerate(rules) for m in re.finditer(rule, text) if right(m))


def test_known_forms():
    for text in TEXTS:
        assert known_spans(text) == plain(text), text[:80]


def test_repeated_number_without_prefix(spark):
    lines = [f"call +1 ({200 + i}) 555-{1000 + 7 * i} or write u{i}@mail.org from 10.0.{i}.7 in 20{i:02} for ${i}.50" for i in range(60)]
    field = train(lines)
    far = "call +1 (417) 555-9321 now. " + "and so on " * 50 + "again 555-9321 then, version 2.0 of 1999."
    docs = spark.createDataFrame([(1, far, "en", "s", 0), (2, None, "en", "s", 0), (3, "", "en", "s", 0)], DOCS)
    got = {r.doc_id: r.f for r in docs.select("doc_id", find_personal_data(F.col("text"), field).alias("f")).collect()}
    assert [(far[s.start:s.end], s.kind, s.known) for s in got[1]] == [("+1 (417) 555-9321", "phone", True), ("555-9321", "phone", False)]
    assert got[2] == got[3] == []


def found_again(text):
    """What the field adds, after learning from numbers in groups that are repeated now and then."""
    lines = [f"call +44 20 {7000 + 13 * i} {1000 + 7 * i} or write u{i}@mail.org from 10.0.{i}.7 in 20{i:02} for ${i}.50, {i} of 1{i:03}"
             + f" and again 20 {7000 + 13 * i} {1000 + 7 * i} then" * (i % 3 == 0)
             + " with card 4000 0566 5566 5556 now" * (i % 4 == 0) for i in range(60)]
    field = train(lines)
    spans = spans_of([text], field, MIN_PROBABILITY)[0]
    return [(text[s["start"]:s["end"]], s["kind"]) for s in spans if not s["known"]]


def test_repeated_numbers_in_groups():
    for clear, bare, kind in [("+44 20 7946 0958", "20 7946 0958", "phone"), ("+33 1 23 45 67 89", "1 23 45 67 89", "phone"), ("+44 20 7946 0958", "2079460958", "phone"),
                              ("4111 1111 1111 1111", "1111 1111 1111", "card")]:
        assert found_again(f"first {clear} here. " + "and so on " * 50 + f"again {bare} then, 12 of 1999.") == [(bare, kind)]


def test_many_mentions_far_from_the_clear_one():
    assert found_again("call 20 7946 0958 now " * 40 + "or +44 20 7946 0958 then " + "call 20 7946 0958 now " * 40) == [("20 7946 0958", "phone")] * 80


def test_long_texts_take_time_in_proportion():
    """A log of addresses, a text without spaces and a long table of numbers, a megabyte or so each."""
    field = train(["write u1@mail.org from 10.0.0.7 in 2021", "call +1 (201) 555-1007 now"])
    log = " ".join(f"u{i}@mail{i % 977}.org from 10.{i % 250}.{i // 250}.7 ok" for i in range(25_000))
    began = time.monotonic()
    assert sum(s["known"] for s in spans_of([log], field, MIN_PROBABILITY)[0]) == 50_000
    for text in ("7" + "漢" * 1_000_000, "1" * 1_000_000, "@" * 1_000_000, "12.5 " * 50_000):
        assert not any(s["known"] for s in spans_of([text], field, MIN_PROBABILITY)[0])
    assert time.monotonic() - began < 60


def test_training_sample_has_a_bound_in_bytes(spark):
    docs = [(1, "a@b.org " * 1000, "en", "s", 0), (2, "call 20 7946 0958", "en", "s", 0), (2, "call 20 7946 0958", "en", "s", 0), (None, "x@y.org", "en", "s", 0)]
    field = learn_field(spark.createDataFrame(docs, DOCS), max_bytes=100)
    assert all((a == b).all() for a, b in zip(field, train(["call 20 7946 0958"])))


def test_odd_tables(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    field = learn_field(docs)
    assert docs.select(find_personal_data(F.col("text"), field).alias("f")).count() == len(documents())
    assert docs.limit(0).select(find_personal_data(F.col("text"), learn_field(docs.limit(0)))).count() == 0
    assert len(KINDS) == 4
