"""Password hashing: salted bcrypt for every account, computed on the executors.

bcrypt is deliberately slow (about 0.1 s per hash at cost 10), so accounts are spread over
many tasks before hashing. The secret text exists only inside the task that hashes it; it
is never a column of any written table.

The hashing backend is the ``bcrypt`` package when installed, else the system ``libcrypt``
(``$2y$`` hashes). Without either the job fails: no weaker hash is ever substituted.
"""

from __future__ import annotations

import ctypes
import ctypes.util
import os
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.functions.columns import concat_with_timestamp


class _Backend:
    def __init__(self):
        self.kind = None
        try:
            import bcrypt  # optional dependency
            self.kind, self.mod = "package", bcrypt
            return
        except ImportError:
            pass
        name = ctypes.util.find_library("crypt") or "libcrypt.so.1"
        lib = ctypes.CDLL(name)
        lib.crypt_gensalt_rn.restype = ctypes.c_char_p
        lib.crypt_gensalt_rn.argtypes = [ctypes.c_char_p, ctypes.c_ulong, ctypes.c_char_p,
                                         ctypes.c_int, ctypes.c_char_p, ctypes.c_int]
        lib.crypt_r.restype = ctypes.c_char_p
        lib.crypt_r.argtypes = [ctypes.c_char_p, ctypes.c_char_p, ctypes.c_void_p]
        self.kind, self.lib = "libcrypt", lib
        self.work = ctypes.create_string_buffer(1 << 16)
        self.salt_buf = ctypes.create_string_buffer(128)

    def hash(self, secret: bytes, cost: int) -> str:
        secret = secret[:72]
        if self.kind == "package":
            return self.mod.hashpw(secret, self.mod.gensalt(cost, b"2b")).decode().replace("$2b$", "$2y$", 1)
        salt = self.lib.crypt_gensalt_rn(b"$2y$", cost, os.urandom(16), 16, self.salt_buf, 128)
        if not salt:
            raise RuntimeError("bcrypt salt generation failed")
        out = self.lib.crypt_r(secret, salt, self.work)
        if not out or out.startswith(b"*"):
            raise RuntimeError("bcrypt hashing failed")
        return out.decode()

    def verify(self, secret: bytes, hashed: str) -> bool:
        secret = secret[:72]
        if self.kind == "package":
            return self.mod.checkpw(secret, hashed.replace("$2y$", "$2b$", 1).encode())
        out = self.lib.crypt_r(secret, hashed.encode(), self.work)
        return bool(out) and out.decode() == hashed


def backend() -> _Backend:
    """A hashing backend; cheap to build, so each Arrow batch builds its own."""
    return _Backend()


def _secret_bytes(v) -> bytes | None:
    return v.encode("utf-8") if isinstance(v, str) else None


def _make_udfs(cost: int):
    @F.pandas_udf(T.StringType())
    def bcrypt_hash(secrets: pd.Series) -> pd.Series:
        b = backend()
        return pd.Series([None if (s := _secret_bytes(v)) is None else b.hash(s, cost)
                          for v in secrets], dtype=object)

    @F.pandas_udf(T.BooleanType())
    def bcrypt_verify(secrets: pd.Series, hashes: pd.Series) -> pd.Series:
        b = backend()
        return pd.Series([bool(h) and (s := _secret_bytes(v)) is not None and b.verify(s, h)
                          for v, h in zip(secrets, hashes)], dtype=bool)

    return bcrypt_hash.asNondeterministic(), bcrypt_verify


def legacy_secret(df: DataFrame) -> Column:
    """The legacy per-account secret: ``name + '_' + created_at`` ('yyyy-MM-dd HH:mm:ss').

    Anyone knowing a login and its registration time can derive it, so it is offered for
    compatibility only. A missing registration time takes the run's current time, as the
    legacy date parser did.
    """
    return concat_with_timestamp(df["name"], F.coalesce(df["created_at"], F.localtimestamp()))


# Characters of every bcrypt hash.
HASH_LENGTH = 60

# Hashes per task at cost 10 (about 0.1 s each): a task stays near three minutes, so a lost
# executor costs little rework. Each extra cost step doubles the time of a hash.
HASHES_PER_TASK = 2_000


def hashing_partitions(df: DataFrame, cost: int = 10) -> int:
    """Partitions for hashing ``df``: enough that every core is busy, and more as the row
    count grows so that no task hashes more than its share."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = max(spark.sparkContext.defaultParallelism * 4, shuffle)
    per_task = max(1, int(HASHES_PER_TASK * 2.0 ** (10 - cost)))
    return max(floor, -(-df.count() // per_task))


def hash_credentials(df: DataFrame, secret: Column, cost: int = 10, out: str = "password",
                     key: str = "id", with_verification: bool = False) -> DataFrame:
    """Add a salted bcrypt hash of ``secret`` (a column expression over ``df``) as ``out``.

    Rows are hash-partitioned by ``key`` into a number of partitions that grows with the row
    count (see :func:`hashing_partitions`), so the CPU-bound hashing runs on every core and no
    task runs long (adaptive coalescing does not merge them back). With
    ``with_verification`` a ``verifies`` flag checks each new hash against its secret.
    The secret is never a column of the result.
    """
    hash_udf, verify_udf = _make_udfs(cost)
    # The secret is computed after the shuffle, inside the hashing task, so it never reaches
    # shuffle files.
    staged = df.repartition(hashing_partitions(df, cost), key).withColumn(out, hash_udf(secret))
    if with_verification:
        staged = staged.withColumn("verifies", verify_udf(secret, F.col(out)))
    return staged


def verify_credentials(df: DataFrame, secret: Column, hashed: str = "password") -> Column:
    """Column: does ``hashed`` verify against ``secret``?"""
    return _make_udfs(4)[1](secret, F.col(hashed))


# Workers may not have this package on their path: ship these functions inside the UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
