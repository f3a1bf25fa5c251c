"""HMAC-SHA256 (RFC 2104) as a Spark expression, so signature checks stay in the JVM.

HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)), with K' the key padded to the
64-byte SHA-256 block. The padded keys are computed once on the driver and enter the
plan as binary literals: treat query plans and event logs of these jobs as secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def _pads(key: bytes) -> tuple[bytes, bytes]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha256_hex(key: bytes, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 bytes of ``message`` under ``key``."""
    inner, outer = _pads(key)
    message_bytes = F.encode(message, "UTF-8")
    inner_hash = F.unhex(F.sha2(F.concat(F.lit(inner), message_bytes), 256))
    return F.sha2(F.concat(F.lit(outer), inner_hash), 256)
