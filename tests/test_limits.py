"""Values beyond everyday ranges: late dates, large ids, white space in addresses, tables of many files."""

import os

from contentmill.functions.columns import coerce_integer, epoch_to_date
from contentmill.operators.quality import validate_accounts
from contentmill.plans import catalog


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    # Dates after the year 9999 can only be compared as text.
    return [r[0] for r in rows.orderBy("i").select(expression.cast("string")).collect()]


def test_dates_after_the_year_9999(spark):
    values = ["1487970000", "1487970000000", "92000000000000000", "-1", None, "0"]
    got = column(spark, values, epoch_to_date("v", "UTC"))
    assert got[0] == "2017-02-24" and got[3] is None and got[4] is None and got[5] == "1970-01-01"
    assert got[1].startswith("+49121-") and got[2] is None


def test_large_ids_written_with_an_exponent(spark):
    assert column(spark, ["9.21e18", "9.3e18", "9223372036854775807", "1.5e1"], coerce_integer("v")) == [
        "9210000000000000000", None, "9223372036854775807", "15"]


def test_white_space_in_addresses_is_reported(spark):
    # Made-up sign-up requests.
    schema = "request_id long, name string, email string, password string, password_confirmation string, submitted_at timestamp_ntz"
    emails = ["a@b.com\n", "a\u00a0b@c.com", "a@b.com"]
    requests = spark.createDataFrame([(i, "N", e, "secret1", "secret1", None) for i, e in enumerate(emails)], schema)
    users = spark.createDataFrame([], "id long, email string")
    found = validate_accounts(requests, users, "UNICODE_CI_AI_RTRIM").where("rule = 'email'")
    assert sorted(r.request_id for r in found.collect()) == [0, 1]


def test_stream_reads_a_table_of_many_files(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in os.listdir(source):
        if name != "account_requests.parquet":
            os.symlink(os.path.join(source, name), os.path.join(scratch, name))
    requests = spark.read.parquet(os.path.join(source, "account_requests.parquet"))
    requests.repartition(3).write.parquet(os.path.join(scratch, "account_requests.parquet"))
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    assert rows(catalog.validate_account_stream(spark, scratch)) == rows(catalog.validate_accounts(spark, source))
