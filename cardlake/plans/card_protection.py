"""Take clear card data out of a warehouse; keyed tokens keep cards and accounts comparable."""

from __future__ import annotations

import hmac
import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardlake.functions.cleaning import strip_all_ws
from cardlake.plans.layers import bronze_load
from cardlake.plans.warehouse import Warehouse
from cardlake.sources.tables import write_table

CARD_TABLES = ("bronze/credit_cards_raw", "silver/cards", "star/dim_cards")
SHORTEST_KEY = 16


def keyed_token(key: bytes) -> Callable[[Column], Column]:
    """A function from text to its HMAC-SHA256 under ``key`` in hexadecimal digits; NULL stays NULL.

    Card numbers are few enough to try them all, so a plain hash would give
    them away. The key travels with the function's code and not as a literal,
    which would show in query plans and event logs.
    """
    if len(key) < SHORTEST_KEY:
        raise ValueError(f"the key has {len(key)} bytes; it needs {SHORTEST_KEY} or more, so that it cannot be guessed")

    @arrow_udf("string")
    def token(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else hmac.digest(key, v.encode(), "sha256").hex() for v in values.to_pylist()], pa.string())

    return token


def protected_cards(cards: DataFrame, key: bytes) -> DataFrame:
    """The cards without PIN, security code and track data, and with tokens for card number and IBAN.

    White space does not count, nor does the case of A to Z in an IBAN. The last
    four characters of a card number stay if it has eight or more.
    """
    token = keyed_token(key)
    pan = F.nullif(strip_all_ws("pan"), F.lit(""))
    iban = F.nullif(F.translate(strip_all_ws("iban"), ascii_lowercase, ascii_uppercase), F.lit(""))
    card_id = "card_id" if "card_id" in cards.columns else "id"
    return cards.select(F.col(card_id).alias("card_id"), "user_id", F.when(F.char_length(pan) >= 8, F.right(pan, F.lit(4))).alias("pan_last4"),
                        token(pan).alias("pan_token"), token(iban).alias("iban_token"), "expiring_date")


def protect_cards(wh: Warehouse, key: bytes) -> DataFrame:
    """Replace the bronze, silver and star card tables by protected ones and delete the clear files; the silver table.

    The clear files go only after all three tables are replaced, so a run that
    stops can be repeated. Files that another warehouse wrote are not this one's
    to delete: then nothing changes and an error names them. The export keeps
    its clear values. Tables built from it anew have to be protected again,
    which with the same key gives the same tokens.
    """
    if not wh.is_built("bronze/credit_cards_raw"):
        bronze_load(wh, ("credit_cards_raw",))
    clear = [path for name in CARD_TABLES if "pan" in wh.table(name).columns for path in wh.paths(name)]
    if foreign := [path for path in clear if not wh.wrote(path)]:
        raise ValueError(f"clear card data lies in files of another warehouse: {foreign}")
    version, targets = uuid.uuid4().hex[:8], {}
    for name in CARD_TABLES:
        if "pan" in wh.table(name).columns:
            targets[name] = f"{wh.root}/{name}-protected-{version}"
            write_table(protected_cards(wh.table(name), key), targets[name])
    for name, target in targets.items():
        wh.replace(name, target)
        wh.mark_written(name)
    for path in clear:
        wh.remove(path)
    return wh.table("silver/cards")
