"""Clear card data leaves the warehouse's tables and files. Cards, numbers and keys are made up for the test."""

from __future__ import annotations

import glob

import pytest

from cardlake.plans import card_protection
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import RAW_SCHEMAS

KEY, OTHER = b"first made-up key", b"other made-up key"
SECRET = {"pin": "9173", "cvv": "846", "track1": "%B-TRACK-ONE", "track2": ";TRACK-TWO"}
CARDS = [("C1", "4000 1234 5678 9010", "es12 3456"), ("C2", "4000123456789010", "ES123456"), ("C3", "4000123456789011", "ÉS123456"),
         ("C4", "1234567", "éS123456"), ("C5", " \t", ""), ("C6", None, None), ("C7", "12345678", "es 123457")]


@pytest.fixture()
def wh(spark, scratch):
    schema = RAW_SCHEMAS["credit_cards_raw"]
    rows = [{"id": i, "user_id": "1", "pan": pan, "iban": iban, "expiring_date": "10/30/25", **SECRET} for i, pan, iban in CARDS]
    spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema).write.parquet(f"{scratch}/exports/credit_cards_raw.parquet")
    return Warehouse(spark, f"{scratch}/exports", f"{scratch}/warehouse")


def test_cards_stay_comparable_without_clear_values(wh):
    got = {r.card_id: r for r in card_protection.protect_cards(wh, KEY).collect()}
    assert {i: r.pan_last4 for i, r in got.items()} == {"C1": "9010", "C2": "9010", "C3": "9011", "C4": None, "C5": None, "C6": None, "C7": "5678"}
    assert got["C1"].pan_token == got["C2"].pan_token and got["C1"].iban_token == got["C2"].iban_token
    assert len({got[i].pan_token for i in ("C1", "C3", "C4", "C7")}) == len({got[i].iban_token for i in ("C1", "C3", "C4", "C7")}) == 4
    assert all(got[i][c] is None for i in ("C5", "C6") for c in ("pan_token", "iban_token"))
    assert got["C1"].expiring_date == "10/30/25"
    again = {r.card_id: r for r in card_protection.protected_cards(wh.raw("credit_cards_raw"), KEY).collect()}
    assert again == got
    other = card_protection.protected_cards(wh.raw("credit_cards_raw"), OTHER).where("pan_token is not null").collect()
    assert not {r.pan_token for r in other} & {r.pan_token for r in got.values()}


def test_no_clear_value_is_left_in_any_file(spark, wh):
    before = wh.raw("credit_cards_raw").collect()
    wh.rebuild("silver/cards")
    card_protection.protect_cards(wh, KEY)
    files = glob.glob(f"{wh.root}/**/*.parquet", recursive=True)
    assert files
    for file in files:
        values = {str(v) for row in spark.read.parquet(file).collect() for v in row}
        assert not values & ({pan for _, pan, _ in CARDS if pan} | set(SECRET.values()))
    assert wh.raw("credit_cards_raw").collect() == before
    first = wh.table("silver/cards").collect()
    assert card_protection.protect_cards(wh, KEY).collect() == first  # nothing is left to do


def test_files_of_another_warehouse_and_weak_keys_are_refused(wh, scratch):
    wh.ensure("silver/cards")
    fork = wh.fork(f"{scratch}/fork")
    with pytest.raises(ValueError, match="another warehouse"):
        card_protection.protect_cards(fork, KEY)
    with pytest.raises(ValueError, match="16 or more"):
        card_protection.protect_cards(wh, b"short")
    assert "pan" in wh.table("silver/cards").columns
