"""Pseudonyms: permutations, valid formats, links between texts.  All personal data here is made up for the test."""

from __future__ import annotations

import re
from datetime import datetime
from time import perf_counter

import pandas as pd
import pytest

from conftest import table_dirs
from mintaka.llm import jobs, pseudonyms
from mintaka.llm.pseudonyms import luhn_digit, permute, pseudonymised

KEY = b"a key for tests"


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256, 1000])
def test_permute_is_a_permutation(size):
    assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))


@pytest.mark.parametrize("shape,value", [
    (r"card \d{4} \d{4} \d{4} \d{4}\.", "card 4111 1111 1111 1111."),
    (r"card \d{16}", "card 4111111111111111"),
    (r"born \d{4}-\d\d-\d\d,", "born 1984-02-29,"),
    (r"am \d\d\.\d\d\.\d{4}", "am 24.12.1999"),
    (r"on \d\d/\d\d/\d{4}", "on 12/24/1999"),
    (r"ssn \d{3}-\d\d-\d{4}", "ssn 078-05-1120"),
    (r"call \+1 \(\d{3}\) \d{3}-\d{4}!", "call +1 (212) 555-0123!"),
    (r"\w+ \(\d{3}\) \d{3}-\d{4}", "ring (212) 555-0123"),
    (r"from \d+\.\d+\.\d+\.\d+ today", "from 192.168.0.17 today"),
    (r"[a-z]+\.[a-z]+\d\d@mail\.example\.com", "ann.lee42@mail.example.com"),
    (r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", "GB82 WEST 1234 5698 7654 32"),
    (r'token = "[0-9a-f]{40}"', 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"'),
])
def test_values_change_within_their_format(shape, value):
    new, count = pseudonymised(value, KEY)
    assert count == 1 and new != value and len(new) == len(value)
    assert re.fullmatch(shape, new)
    assert pseudonymised(new, KEY)[1] == 1, "a pseudonym is a valid value again"
    assert pseudonymised(f"again {value} and {value}", KEY)[0].count(new) == 2
    assert pseudonymised(value, b"another key")[0] != new


@pytest.mark.parametrize("value,text", [
    ("4111 1111 1111 1111", "{} 123"), ("4111 1111 1111 1111", "{} 12/27"), ("4111 1111 1111 1111", "12 {}"),
    ("4111-1111-1111-1111", "{}-12345"), ("4111111111111111", "7 {} 123 2024"), ("3782 822463 10005", "no. 44 {} 1234"),
    ("4111 1111 1111 1111", "1 2 3 {} 5 6 7 8 9"), ("ES91 2100 0418 4502 0005 1332", "{} BIC"), ("AT61 1904 3002 3457 3201", "{} EUR 20"),
    ("SE45 5000 0000 0583 9825 7466", "{} SWIFT"), ("ES9121000418450200051332", "{} BIC"), ("BE68 5390 0754 7034", "AB12 {} BANK"),
])
def test_values_beside_other_numbers_and_words(value, text):
    new, count = pseudonymised(text.format(value), KEY)
    assert count == 1 and new == text.format(pseudonymised(value, KEY)[0]) != text.format(value)


def test_several_values_in_one_row():
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004"]
    rest = ["1984-02-29", "192.168.0.17", "078-05-1120"]
    new, count = pseudonymised(" ".join([*cards, *rest]), KEY)
    assert count == 5 and new == " ".join(pseudonymised(x, KEY)[0] for x in [*cards, *rest])


def test_check_digits_and_calendar_hold():
    for i in range(200):
        number = f"{i:015d}"
        new = pseudonymised(number + luhn_digit(number), KEY)[0]
        assert luhn_digit(new[:-1]) == new[-1]
        day = pseudonymised(f"2000-{i % 12 + 1:02d}-{i % 28 + 1:02d}", KEY)[0]
        datetime.strptime(day, "%Y-%m-%d")


@pytest.mark.parametrize("text", [
    "", "no values here", "4111 1111 1111 1112 fails its check digit", "2023-02-30 is no day", "999.1.1.1", "version 1.2.3",
    "GB00 WEST 1234 5698 7654 32", "12 of 40 people", "a = b @ c", "section 12.5.2024.7",
    " ".join(map(str, range(1990, 2030))), "ES00 2100 0418 4502 0005 1332 BIC",
])
def test_other_text_stays(text):
    assert pseudonymised(text, KEY) == (text, 0)


def test_rows_of_years_and_small_numbers_stay():
    years = [" ".join(map(str, range(y, y + 4 * step, step))) for y in range(1900, 2090) for step in (1, 2, 5)]
    small = [" ".join(f"{(i * 37 + k * k * 11) % 90 + 10}" for k in range(8)) for i in range(1000)]
    assert [x for x in years + small if pseudonymised(x, KEY)[1]] == []


def test_a_very_long_line_of_numbers():
    """Time grows with the line: ten times the numbers take about ten times as long."""

    def seconds(n: int) -> float:
        line = " ".join(f"{i * 7919 % 9000 + 1000}" for i in range(n))
        start = perf_counter()
        pseudonymised(line, KEY)
        return perf_counter() - start

    assert seconds(40_000) < 30 * max(seconds(4_000), 0.01)


def test_whole_table_keeps_everything_but_the_values(spark):
    for root in table_dirs():
        docs = pd.read_parquet(f"{root}/documents.parquet")
        got = jobs.documents_with_pseudonyms(spark, root).toPandas()
        assert list(got.columns) == list(docs.columns) and len(got) == len(docs)
        if docs["doc_id"].is_unique:
            both = docs.merge(got, on="doc_id", suffixes=("", "_new"))
            known = both["text"].notna()
            assert (both["text_new"].isna() == ~known).all()
            assert (both.loc[known, "text"].str.len() == both.loc[known, "text_new"].str.len()).all()
            mails = both.loc[known, "text"].str.findall(r"[\w.]+@[\w.]+\w").explode().dropna().unique()
            new_texts = "\n".join(both.loc[known, "text_new"])
            assert len(mails) and not any(m in new_texts for m in mails)


def test_nulls_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, "t"), (None, "mail bo.b@example.com", None)], "doc_id long, text string, key string")
    rows = {r["doc_id"]: r for r in pseudonyms.with_pseudonyms(docs, KEY).collect()}
    assert rows[1]["text"] is None and rows[1]["key"] == "t"
    assert re.fullmatch(r"mail \w\w\.\w@example\.com", rows[None]["text"])
    assert pseudonyms.with_pseudonyms(docs.limit(0), KEY).count() == 0
