"""Verify HMAC-SHA256 webhook signatures."""

import base64
import binascii
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Prefixes that the webhook provider uses for secrets and signatures.
SECRET_PREFIX = "whsec_"
SIGNATURE_PREFIX = b"v1,"


def _decode_signing_key(secret: str | None) -> bytes:
    try:
        key = base64.b64decode(
            (secret or "").strip().removeprefix(SECRET_PREFIX), validate=True
        )
    except binascii.Error:
        raise ValueError("The webhook secret is not valid base64.") from None
    if not key:
        raise ValueError("A webhook secret is required.")
    return key


def make_signature_verifier(secret: str | None) -> Callable[[Column, Column], Column]:
    """Build a predicate on (message bytes, signature header) that never returns null.

    The header may contain several space-separated signatures, of which only one must match. The
    key is held only in the UDF's closure, so it never appears in query plans or event logs.
    """
    key = _decode_signing_key(secret)

    def verify_signature(message: bytes | None, header: bytes | None) -> bool:
        if message is None or header is None:
            return False
        expected = SIGNATURE_PREFIX + base64.b64encode(
            hmac.digest(key, message, "sha256")
        )
        return any(
            hmac.compare_digest(signature, expected) for signature in header.split(b" ")
        )

    @arrow_udf("boolean")
    def has_valid_signature(messages: pa.Array, headers: pa.Array) -> pa.Array:
        return pa.array(
            map(verify_signature, messages.to_pylist(), headers.to_pylist()), pa.bool_()
        )

    return lambda message, header: has_valid_signature(message, header.cast("binary"))
