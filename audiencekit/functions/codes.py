"""Repeatable voucher codes as native Spark expressions.

A code is the RFC 4648 base32 text of HMAC-SHA256(secret, message). Spark has
no HMAC function, so the key is padded once on the driver (RFC 2104) and the
two SHA-256 passes run as ``sha2`` over binary concatenations. Only the first
16 base32 characters are ever used, i.e. the first 80 bits of the digest: two
40-bit chunks, each read with ``conv`` and cut into eight 5-bit symbols.

The padded key appears in query plans and event logs; treat both as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RFC 4648 base32 alphabet.
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BLOCK = 64


def _pads(secret: str) -> tuple[str, str]:
    key = secret.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return inner, outer


def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Hex HMAC-SHA256 of a string column under a fixed secret."""
    if not secret:
        raise ValueError("an empty secret cannot sign voucher codes")
    inner, outer = _pads(secret)
    inner_hex = F.sha2(F.concat(F.unhex(F.lit(inner)), F.encode(message, "UTF-8")), 256)
    return F.sha2(F.concat(F.unhex(F.lit(outer)), F.unhex(inner_hex)), 256)


def base32_prefix16(digest_hex: Column) -> Column:
    """First 16 base32 characters of a hex digest (its first 80 bits)."""
    symbols = []
    for chunk in range(2):
        value = F.conv(F.substring(digest_hex, chunk * 10 + 1, 10), 16, 10).cast("long")
        for i in range(8):
            index = F.shiftright(value, 35 - 5 * i).bitwiseAND(F.lit(31))
            symbols.append(F.substring(F.lit(BASE32_ALPHABET), (index + 1).cast("int"), F.lit(1)))
    return F.concat(*symbols)


def code_subject(user_id: Column) -> Column:
    """User id text for messages: upper case; other non-alphanumerics as '_', outer '_' trimmed."""
    s = F.upper(user_id.cast("string"))
    s = F.regexp_replace(s, r"[^A-Z0-9]", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def campaign_message(campaign: str, user_id: Column, year: int, iso_week: str | None = None,
                     tier: Column | int | None = None) -> Column:
    ident = code_subject(user_id)
    if campaign == "restock":
        t = tier if isinstance(tier, Column) else F.lit(tier)
        return F.concat(F.lit(f"wishlist-back-in:{iso_week}:tier:"), t.cast("string"), F.lit(":user:"), ident)
    prefix = {"birthday": "birthday", "anniversary": "anniversary", "winback": "winback"}[campaign]
    return F.concat(F.lit(f"{prefix}:{year}:user:"), ident)


def with_campaign_code(df: DataFrame, campaign: str, secret: str, year: int, iso_week: str | None = None,
                       tier: Column | int | None = None, user_col: str = "user_id", out: str = "code") -> DataFrame:
    """Add the code of each row's user for one campaign period.

    birthday: B[:16]; anniversary: 'ANV' + B[:13] unless B starts with ANV;
    winback: 'WB' + B[:14] unless B starts with WB; restock: 'WBI{T}-' + B[:13].
    The digest and its base32 prefix are separate projections, so the HMAC
    runs once per row rather than once per referenced character.
    """
    msg = campaign_message(campaign, F.col(user_col), year, iso_week, tier)
    staged = df.withColumn("_code_digest", hmac_sha256_hex(secret, msg)).withColumn(
        "_code_b32", base32_prefix16(F.col("_code_digest")))
    b = F.col("_code_b32")
    if campaign == "birthday":
        code = b
    elif campaign == "anniversary":
        code = F.when(b.startswith("ANV"), b).otherwise(F.concat(F.lit("ANV"), F.substring(b, 1, 13)))
    elif campaign == "winback":
        code = F.when(b.startswith("WB"), b).otherwise(F.concat(F.lit("WB"), F.substring(b, 1, 14)))
    elif campaign == "restock":
        t = tier if isinstance(tier, Column) else F.lit(tier)
        code = F.concat(F.lit("WBI"), t.cast("string"), F.lit("-"), F.substring(b, 1, 13))
    else:
        raise ValueError(f"unknown campaign {campaign!r}")
    return staged.withColumn(out, code).drop("_code_digest", "_code_b32")


def voucher_id_from_code(code: Column) -> Column:
    """A distributed voucher id: the first 15 hex digits of sha256(code)."""
    return F.conv(F.substring(F.sha2(code, 256), 1, 15), 16, 10).cast("long")
