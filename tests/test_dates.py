from datetime import UTC, date, datetime

from newsloom.functions.dates import batch_id, iso_8601_ms, rfc_2822_ms, utc_day
from tests.support import epoch_ms, at_hour, collect_as_dict

TIMESTAMP_MS = epoch_ms(datetime(2025, 11, 14, 2, 30, tzinfo=UTC))
MINUTE, HOUR = 60_000, 3_600_000


def read(frame, cases, parse_expr):
    df = frame("text string", [(text,) for text in cases])
    return collect_as_dict(df.withColumn("ms", parse_expr), "text", "ms")


def test_rfc_2822(frame):
    cases = {
        "Thu, 14 Nov 2025 09:30:00 +0700": TIMESTAMP_MS,
        " FRI,14  NOV 2025 9:30+0700 (ICT)\n": TIMESTAMP_MS,
        "14 Nov 2025 02:30:00 GMT": TIMESTAMP_MS,
        "Fri 14 Nov 2025 02:30:00 ": TIMESTAMP_MS,
        "Fri, 14 Nov 25 02:30 -0000": TIMESTAMP_MS,
        "Thu, 13 Nov 2025 21:30:00 EST": TIMESTAMP_MS,
        "Thu, 13 Nov 2025 19:30:00 pdt": TIMESTAMP_MS,
        "Thu, 13 Nov 2025 23:00:00 -0330": TIMESTAMP_MS,
        "14 Nov 2025 02:30:00 GMT+7": TIMESTAMP_MS,
        "14 Nov 2025 02:30:00 +07:00": TIMESTAMP_MS,
        "14 Nov 2025 02:30:00 +07": TIMESTAMP_MS - 7 * MINUTE,
        "1 Jan 69 00:00": epoch_ms(datetime(1969, 1, 1, tzinfo=UTC)),
        "1 Jan 68 00:00": epoch_ms(datetime(2068, 1, 1, tzinfo=UTC)),
        "29 Feb 1200 00:00": epoch_ms(datetime(1200, 2, 29, tzinfo=UTC)),
        "9 Mar 2025 02:30": epoch_ms(at_hour(2.5)),
    }
    assert read(frame, cases, rfc_2822_ms("text")) == cases


def test_invalid_rfc_2822_dates_parse_to_null(frame):
    cases = [
        None,
        "",
        "n/a",
        "1763087400",
        "2025-11-14T09:30:00+07:00",
        "Fri, 14 Nov 2025",
        "31 Nov 2025 09:30:00 +0700",
        "29 Feb 2025 09:30",
        "14 Xyz 2025 09:30",
        "14 Nov 0000 09:30",
        "14 Nov 2025 24:00",
        "14 Nov 2025 09:60",
        "14 Nov 2025 09:30:60",
        "14 Nov 2025 09:30:61",
        "14 Nov 2025 09:30 +2400",
        "14 Nov 2025 09:30 +99999999999999999999",
    ]
    assert read(frame, cases, rfc_2822_ms("text")) == dict.fromkeys(cases)


def test_loose_zones_parses_nonstandard_utc_offsets(frame):
    zones = {
        "GMT+7": 0,
        "+07": 0,
        "+07:00": 0,
        "utc+7": 0,
        "+0700": 0,
        "GMT": 7,
        "-0:30": 7.5,
    }
    cases = {
        f"14 Nov 2025 09:30:00 {zone}": TIMESTAMP_MS + delta_hours * HOUR
        for zone, delta_hours in zones.items()
    }
    assert read(frame, cases, rfc_2822_ms("text", loose_zones=True)) == cases


def test_iso_8601(frame):
    cases = {
        "2025-11-14T09:30:00+07:00": TIMESTAMP_MS,
        "2025-11-14T09:30:00+0700": TIMESTAMP_MS,
        "2025-11-14T02:30:00": TIMESTAMP_MS,
        "2025-11-14T02:30:00.5Z": TIMESTAMP_MS + 500,
        "2025-11-14T02:30:00.123999Z": TIMESTAMP_MS + 123,
        "2025-11-31T02:30:00Z": None,
        "2025-11-14": None,
    }
    assert read(frame, cases, iso_8601_ms("text")) == cases


def test_days_and_batch_ids_use_utc(frame):
    days = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        TIMESTAMP_MS: date(2025, 11, 14),
        None: None,
    }
    timestamps = frame("ms bigint", [(ms,) for ms in days])
    assert (
        collect_as_dict(timestamps.withColumn("day", utc_day("ms")), "ms", "day")
        == days
    )
    # 02:30 on this day does not exist in the session's time zone (DST gap).
    runs = frame("run_at timestamp", [(at_hour(2.5).replace(microsecond=7),)])
    assert runs.select(batch_id()).first()[0] == "news_20250309_023000"
