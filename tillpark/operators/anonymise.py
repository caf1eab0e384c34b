"""Exports that can be shared: people become codes, free text goes."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PEOPLE = ("operador", "cliente", "correo", "telefono", "repartidor", "direccion")
FREE_TEXT = ("comentario", "comentario_item", "comentario_pedido")
_BLOCK = 64


def keyed_code(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of the text's UTF-8 bytes, in hex; NULL stays NULL.  ``key`` has at most 64 bytes."""
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def anonymise(export: DataFrame, secret: str) -> DataFrame:
    """Ticket or line rows with codes for people and no free text; other columns stay as they are.

    Within a column equal texts get equal codes, in every export and run with the same
    ``secret``, so returning customers can still be counted.  Each column has a key of its
    own, derived from the secret.  The secret itself never enters a query plan, but the
    column keys do: share the tables, not the event logs of the job that wrote them.
    """
    keys = {c: hmac.new(secret.encode(), c.encode(), hashlib.sha256).digest() for c in PEOPLE}
    return export.select(
        *(
            keyed_code(F.col(c), keys[c]).alias(c)
            if c in PEOPLE
            else F.lit(None).cast("string").alias(c)
            if c in FREE_TEXT
            else F.col(c)
            for c in export.columns
        )
    )
