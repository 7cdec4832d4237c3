"""Surrogates never collide, and ordinary words stay."""

from __future__ import annotations

import re

from blotter.llm import surrogates


def test_every_value_of_a_short_format(spark):
    # Made-up numbers: all that the format has.
    numbers = [("phone", f"+1{i:04d}") for i in range(10_000)]
    drawn = surrogates.assign(spark.createDataFrame(numbers, "kind string, value string"), "key").toPandas()
    assert sorted(drawn.surrogate) == [value for _, value in numbers] and (drawn.surrogate != drawn.value).all()


def test_formats_are_permuted():
    for size in (2, 3, 10, 257, 1000):
        moved = [surrogates.other_number(i, size, "key") for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))
    # Made-up values of each kind.
    for kind, value in [("ip", "10.2.3.4"), ("ip", "255.255.255.0"), ("ip6", "2001:db8::8a2e:370"), ("card", "4111 1111 1111 1111"),
                        ("key", "AKIA" + "Q7" * 8), ("key", "ab12" * 40), ("email", "a.b7@mail.example.org"), ("social", "123-45-6789")]:
        new = surrogates.surrogate(kind, value, "key")
        assert new != value and (kind == "key" or surrogates.PATTERN.fullmatch(new))
        if kind != "ip":
            assert re.sub("[0-9a-z]", "0", new.lower())[:-3] == re.sub("[0-9a-z]", "0", value.lower())[:-3]


def test_ordinary_words_and_names_without_a_title(spark):
    # Made-up names.
    rows = [(1, "Mr. Will Smith called. Will you come? Smith paid Will Smith."), (2, "Mr. Brown saw Brown bread in May."), (3, "Mrs. May left."),
            (4, "John Smith called. Smith paid."), (5, "Host 2001:db8::1:2 is up at 12:30:45."), (6, "Mrs. Sander walks; a sander hums. Sander wood."),
            (7, "std::vector and John alone.")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id bigint, text string, n_replaced int")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    found = re.fullmatch(r"Mr\. (\w+) (\w+) called\. Will you come\? \2 paid \1 \2\.", out[1])
    assert found and found[1] != "Will" and found[2] != "Smith"
    assert re.fullmatch(r"Mr\. (?!Brown)\w+ saw Brown bread in May\.", out[2])
    assert re.fullmatch(rf"(?!John)\w+ {found[2]} called\. {found[2]} paid\.", out[4])
    assert "2001:db8" not in out[5] and out[5].endswith("is up at 12:30:45.")
    assert re.fullmatch(r"Mrs\. (?!Sander)\w+ walks; a sander hums\. Sander wood\.", out[6]) and out[7] == rows[6][1]
