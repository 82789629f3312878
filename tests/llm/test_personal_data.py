"""Pseudonyms keep the format, are valid, differ from the value and are the same everywhere. All values are made up."""

import re

from hemaflow.llm.personal_data import DAYS, Pseudonyms, _account_fits, _check_digit_fits, pseudonymised, replace_personal_data

P = Pseudonyms(b"key of the test")


def test_every_kind_is_replaced_in_its_format():
    text = (
        "Write to jo.doe7@mail.example or call +1 (017) 555-7713, card 4111 1111 1111 1111, account DE89 3704 0044 0532 0130 00, "
        'born 1984-02-29 or 3.12.1999, number 123-45-6789, from 10.0.200.7, token = "04dbebab91ab85687d33eeaaf9ac699e1188f962".'
    )
    new, found = pseudonymised(text, P)
    assert found == 9
    form = lambda s: re.sub("[a-z]", "a", re.sub("[0-9]", "0", s))
    assert form(re.sub(r"from .*", "", new)) == form(re.sub(r"from .*", "", text)).replace("0.00.0000", "00.00.0000")
    for value in re.findall(r"\S*\d\S*", text):
        assert value in ("+1",) or value not in new.split()
    assert _check_digit_fits(re.search(r"card ([\d ]+)", new)[1])
    assert _account_fits(re.search(r"account (DE[\d ]+\d)", new)[1])


def test_international_phone_numbers_in_any_groups():
    numbers = {
        "+49 30 1234567": "+49 ", "+33 1 23 45 67 89": "+33 ", "+34 912 345 678": "+34 ", "+4930123456": "+49", "+1 212 555 0123": "+1 ",
        "+49 (0)30 / 123 45-67": "+49 (", "+353.1.234.5678": "+353.", "+35312345678": "+353", "+12125550123": "+1",
    }
    for number, code in numbers.items():
        new, found = pseudonymised(f"Call {number}, 12 to 14 h.", P)
        assert found == 1 and new.startswith(f"Call {code}") and new.endswith(", 12 to 14 h.")
        assert number not in new and len(new) == len(f"Call {number}, 12 to 14 h.")
    for text in ("+1234567", "a+49301234567", "+1234567890123456"):
        assert pseudonymised(text, P) == (text, 0)


def test_account_numbers_next_to_words_in_capitals():
    for before, account, after in (
        ("", "ES91 2100 0418 4502 0005 1332", " BIC"),
        ("", "ES91 2100 0418 4502 0005 1332", " BIC ABCD EF"),
        ("AB12 CODE ", "DE89 3704 0044 0532 0130 00", " SWIFT"),
    ):
        new, found = pseudonymised(before + account + after, P)
        assert found == 1 and new.startswith(before + account[:2]) and new.endswith(after)
        assert account not in new and _account_fits(new[len(before) : len(before + account)])


def test_what_is_not_valid_stays():
    text = "Version 1.2.3.4.5 of 31.02.2000, 300.1.1.1, 4111111111111112, 000-12-3456, page 12-13, 12345678 @ home"
    assert pseudonymised(text, P) == (text, 0)


def test_permutations_reach_every_number_once_and_fix_none():
    for size in (2, 7, 100, 1000):
        got = [P.permuted(i, size, "x") for i in range(size)]
        assert sorted(got) == list(range(size)) and all(i != g for i, g in enumerate(got))
    assert 0 <= P.permuted(DAYS - 1, DAYS, "day") < DAYS


def test_equal_values_stay_linked_and_odd_rows_pass(spark):
    rows = [(1, "a 10.0.0.7 b"), (2, "10.0.0.7"), (2, "10.0.0.7"), (3, None), (4, ""), (None, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.text for r in replace_personal_data(docs, b"k").collect()]
    assert got[0] == f"a {got[1]} b" and got[1] == got[2] != "10.0.0.7"
    assert got[3:] == [None, "", "x" * 100_000]
    assert replace_personal_data(docs.limit(0), b"k").collect() == []
