"""md5-crypt password hashing as Spark expressions.

Spark ships Apache Commons Codec, whose ``Crypt.crypt(secret, salt)`` implements
md5-crypt (``$1$``) and the SHA-2 crypt variants, hashing the secret as UTF-8.
Called through ``reflect`` it runs on the executors, row by row inside the JVM,
with no Python worker.

The scheme hashes a secret built from columns stored next to the hash and uses
an obsolete algorithm.  It is kept for compatibility with existing hashes; a
``$6$`` salt prefix selects SHA-512 crypt instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.functions.rules import col

MD5_PREFIX = "$1$"
SHA512_PREFIX = "$6$"
# Alphabet of crypt salts and hashes.
CRYPT_ALPHABET = "./0-9A-Za-z"
MD5_CRYPT_PATTERN = r"^\$1\$[./0-9A-Za-z]{1,8}\$[./0-9A-Za-z]{22}$"
SHA512_CRYPT_PATTERN = r"^\$6\$(rounds=[0-9]+\$)?[./0-9A-Za-z]{1,16}\$[./0-9A-Za-z]{86}$"

# The notice for a NULL or empty secret.
NULL_SECRET_SQLSTATE = "22004"
NULL_SECRET_MESSAGE = "Senha nula"
NULL_SECRET_HINT = "Insira uma senha para obter seu retorno criptografado"


def fresh_salt(prefix: str = MD5_PREFIX) -> Column:
    """A random salt: the prefix and 8 characters of ``[./0-9A-Za-z]``.

    Six random bytes (from a per-row UUID) in base64 give exactly 8 characters, with
    ``+`` mapped to ``.``.  Non-deterministic: materialise the result before reuse.
    """
    random_bytes = F.unhex(F.substring(F.sha2(F.expr("uuid()"), 256), 1, 12))
    return F.concat(F.lit(prefix), F.translate(F.base64(random_bytes), "+", "."))


def crypt(secret: str | Column, salt: str | Column) -> Column:
    """``crypt(secret, salt)``; the caller guards NULLs."""
    return F.call_function("reflect", F.lit("org.apache.commons.codec.digest.Crypt"), F.lit("crypt"),
                           col(secret), col(salt))


def hash_secret(secret: str | Column, salt: str | Column | None = None) -> Column:
    """``password_hash``: a hash with a fresh salt, NULL for a NULL or empty secret."""
    s = col(secret)
    salt_col = fresh_salt() if salt is None else col(salt)
    return F.when(s.isNotNull() & (s != F.lit("")), crypt(s, salt_col))


def is_well_formed_hash(stored: str | Column) -> Column:
    """The stored value is an md5-crypt or SHA-512-crypt string."""
    h = col(stored)
    return h.rlike(MD5_CRYPT_PATTERN) | h.rlike(SHA512_CRYPT_PATTERN)


def secret_matches(secret: str | Column, stored: str | Column) -> Column:
    """``stored = crypt(secret, stored)``: NULL if either is NULL, false for a malformed hash."""
    s, h = col(secret), col(stored)
    return (F.when(s.isNull() | h.isNull(), F.lit(None).cast("boolean"))
            .when(~is_well_formed_hash(h), F.lit(False))
            .otherwise(crypt(s, h) == h))


def is_rejected_secret(secret: str | Column) -> Column:
    """NULL or the empty string; a string of blanks is not empty."""
    s = col(secret)
    return s.isNull() | (s == F.lit(""))
