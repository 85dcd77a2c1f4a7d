"""Shop tables without personal data, for demos and tests.

Names and addresses are replaced by texts that follow from the row's id, so that frequent names can't
be told from rare ones.  E-mail addresses are replaced by texts that follow from the address, since
reports look for accounts that share one.  Both are keyed hashes: without the secret, nobody can try
out likely originals.

Keep the query plans and event logs of the session as private as the secret, as they hold keys made from it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns with personal texts, by table.
PERSONAL = {
    "shoppers": ("firstname", "lastname", "email"),
    "addresses": ("firstname", "lastname", "address1", "address2", "city", "zip"),
}


def _keyed_hash(secret: str, purpose: str, value: Column) -> Column:
    """128 bits in hex; hashed twice with different keys, so that it can't be extended."""
    inner, outer = (hashlib.sha256(f"{step}:{purpose}:{secret}".encode()).hexdigest() for step in ("inner", "outer"))
    return F.substring(F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), value), 256)), 256), 1, 32)


def pseudonymised(table: DataFrame, name: str, secret: str) -> DataFrame:
    """Table ``name`` of the shop with all its rows and columns, but without personal data.

    Null and blank texts stay as they are, and dates of birth become null.  Two new e-mail addresses are
    equal exactly when the old ones are, apart from case and surrounding blanks.
    """
    if not secret.strip():
        raise ValueError("the secret is blank")

    def replaced(column: str) -> Column:
        old = F.col(column)
        if column == "email":
            new = F.concat(_keyed_hash(secret, "email", F.lower(F.trim(old))), F.lit("@example.invalid"))
        else:
            new = F.concat(F.lit(f"{column}-"), _keyed_hash(secret, f"{name}.{column}", F.col("id").cast("string")))
        return F.when(F.trim(old) != "", new).otherwise(old).alias(column)

    personal = PERSONAL.get(name, ())
    return table.select([
        replaced(column) if column in personal
        else F.lit(None).cast("date").alias(column) if column == "dateofbirth"
        else F.col(column)
        for column in table.columns
    ])
