"""Generate a small random lake with many nulls, duplicates, boundary values and malformed JSON.

All data, including the corrupted payloads, is synthetic.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from barolake import schemas
from barolake.functions.times import DAY, HOUR, MILLISECOND, MINUTE
from barolake.sources.lake import Lake
from tests import building
from tests.building import utc_time, format_time

# Names that differ only in case, whitespace or Unicode normalisation form, and two that sort
# differently by code point than in UTF-16.
CITIES = ["a", "A", "a ", "", "São", "São", "～", "\U0001f326", "x/y=z", "b", "c"]
_POSITIONS = [
    (0.1, 179.9),
    (-0.1, -179.9),
    (0.1, 179.9),
    (0.3, 179.7),
    (0.7, 179.6),
    (0.0, 180.0),
]
_POSITIONS += [(90.0, 0.0), (89.8, 120.0), (89.7, -60.0), (-0.1, -0.1), (0.1, 0.2)]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -100.0,
    70.0,
    70.25,
    -9999.0,
    0.0,
    -0.0,
]
_EDGE_CASE_JSON_VALUES = [None, "17.5", "NaN", "", True, [1], {"v": 1}, 999, -100, 1e3]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "gateway timeout",
    "[]",
    "{}",
    "null",
    "17",
    '"text"',
]
_MALFORMED_PAYLOADS += ['{"twice": 1, "twice": {"nested": 1, "nested": 2}}']
_INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2026-02-30T10:00",
    "2026-09-02T25:00",
    "18:00",
    1788307200,
]


def write_edge_case_lake(folder: Path, seed: int = 1) -> Lake:
    rng = Random(seed)
    return building.write_lake(
        folder,
        locations=_locations(),
        current_responses=_current_responses(rng),
        archive_responses=_archive_responses(rng),
        topic_messages=_messages(rng),
        bronze_messages=_bronze_rows(rng),
        silver_live=_silver_rows(rng, 15 * MINUTE, odd_codes=[None, math.nan]),
        silver_history=_silver_rows(rng, HOUR, odd_codes=[None]),
        gold_hours=_gold_rows(rng),
    )


def _choose_with_edge_cases(rng: Random, default, edge_cases: list, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_number(rng: Random, low: int = 0, high: int = 30) -> float | None:
    return _choose_with_edge_cases(
        rng, rng.randint(4 * low, 4 * high) / 4, _EDGE_CASE_NUMBERS
    )


def _random_json_number(rng: Random):
    return _choose_with_edge_cases(
        rng, rng.choice([1, 1.0, 2.5]), _EDGE_CASE_JSON_VALUES
    )


def _random_time_string(rng: Random, time: datetime):
    variants = [
        f"{format_time(time)}:00{suffix}" for suffix in ("", "Z", ".000999", ".5+00:00")
    ]
    variants.append(f"{format_time(time - 3 * HOUR)}:00-03:00")
    return _choose_with_edge_cases(
        rng, format_time(time), variants + _INVALID_TIMESTAMPS, share=0.25
    )


def _maybe_corrupt_json(rng: Random, text: str) -> str | None:
    return _choose_with_edge_cases(
        rng,
        text,
        [*_MALFORMED_PAYLOADS, text[:-1], text[: len(text) // 2], f"[{text}]"],
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate some rows once, and add skew by repeating one to about a third of the table."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _locations() -> list[dict]:
    city_positions = enumerate(zip(CITIES, _POSITIONS, strict=True), start=2)
    return [
        building.make_location(1, "a", 999.0),
        *[
            building.make_location(location_id, city, *position)
            for location_id, (city, position) in city_positions
        ],
        building.make_location(13, "a", 45.0, display_name=None),
        building.make_location(14, None),
        building.make_location(15, "nowhere", math.nan, None),
        building.make_location(16, "silent", -45.0),
    ]


def _with_random_outcome(rng: Random, response: dict, failing: float) -> dict:
    status = _choose_with_edge_cases(rng, 200, [None, 429, 500], failing)
    error = None if status == 200 else "failed"
    return response | {
        "http_status": status,
        "error_text": error,
        "body": _maybe_corrupt_json(rng, response["body"]),
    }


def _current_responses(rng: Random) -> list[dict]:
    responses = []
    for poll in range(300):
        location_id = rng.choice([1, 2, 2, 2, 3, 5, 9, 13, 14, 99])
        time = utc_time("22:00") + poll * MINUTE
        for attempt in range(1, rng.choice([1, 1, 2, 3]) + 1):
            current = {
                name: _random_json_number(rng) for name in schemas.RESPONSE_FIELDS
            }
            current["time"] = _random_time_string(
                rng, time.replace(minute=time.minute // 30 * 30)
            )
            response = building.make_current_response(
                len(responses),
                location_id,
                _choose_with_edge_cases(rng, current, [None, {}, [current], "soon"]),
                poll_id=poll % 250,
                attempt=attempt,
                collected_at=time - rng.choice([0, 0, 1, 45]) * MINUTE,
            )
            responses.append(_with_random_outcome(rng, response, failing=0.55))
    return responses


def _archive_responses(rng: Random) -> list[dict]:
    responses = []
    for request_id in range(60):
        start, hours = utc_time("00:00", rng.randint(-2, 1)), rng.choice([0, 5, 24, 48])
        times = [
            _random_time_string(
                rng, start + _choose_with_edge_cases(rng, step, [0]) * HOUR
            )
            for step in range(hours)
        ]
        hourly = {"time": _choose_with_edge_cases(rng, times, [None, "today"])}
        for name in rng.sample(list(schemas.RESPONSE_FIELDS), 9):
            values = [
                _random_json_number(rng)
                for _ in range(hours + rng.choice([-2, 0, 0, 3]))
            ]
            hourly[name] = _choose_with_edge_cases(
                rng, values, [None, 5, "none", {"a": 1}]
            )
        response = building.make_archive_response(
            request_id,
            rng.choice([1, 2, 3, 4, 5, 9, 13, 14, 15, 99]),
            _choose_with_edge_cases(rng, hourly, [None, [], "none"]),
            start_date=start.date(),
            end_date=(start + rng.randint(-2, 2) * DAY).date(),
            collected_at=utc_time("12:00", rng.randint(3, 4)),
        )
        responses.append(_with_random_outcome(rng, response, failing=0.1))
    return responses


def _random_payload(rng: Random, sent_at: datetime) -> str | None:
    delay = (
        _choose_with_edge_cases(
            rng, 0, [30, 45, 90, 200, 60 * 24 * 365 * 60], share=0.2
        )
        * MINUTE
    )
    observed_at = _random_time_string(
        rng, sent_at.replace(minute=sent_at.minute // 30 * 30, second=0) - delay
    )
    city = _choose_with_edge_cases(
        rng, rng.choice(CITIES[:3]), [None, 7, *CITIES], share=0.2
    )
    event = json.loads(
        building.payload(city, observed_at, **dict.fromkeys(schemas.MEASURES, 1))
    )
    event |= {
        "event_id": _choose_with_edge_cases(
            rng, event["event_id"], [None, event["event_id"].upper()]
        ),
        "collected_at": _choose_with_edge_cases(
            rng, (sent_at - 1500 * MILLISECOND).isoformat(), _INVALID_TIMESTAMPS
        ),
        "temperature_c": _random_json_number(rng),
        **_choose_with_edge_cases(
            rng, {}, [{"City": "b"}, {"extra": {"city": "b"}}, {"é.x": [1]}]
        ),
    }
    event.pop(_choose_with_edge_cases(rng, None, list(event)), None)
    return _maybe_corrupt_json(rng, json.dumps(event, ensure_ascii=rng.random() < 0.5))


def _messages(rng: Random) -> list[dict]:
    return [
        building.message(
            offset,
            _random_payload(rng, utc_time("15:00", 2) + offset % 90 * MINUTE),
            msg_key=_choose_with_edge_cases(rng, b"a", [None, b"", "São".encode()]),
            msg_topic=_choose_with_edge_cases(rng, "weather.raw", ["Weather.raw"]),
            msg_partition=rng.randrange(4),
            msg_timestamp=utc_time("16:00", 2) + rng.randrange(2) * MINUTE,
        )
        for offset in range(300, 800)
    ]


def _bronze_rows(rng: Random) -> list[dict]:
    rows, sent_at = {}, utc_time("13:40", 2)
    for offset in range(600):
        sent_at += timedelta(
            seconds=_choose_with_edge_cases(rng, 20, [0, 600], share=0.02)
        )
        row = building.landed(
            _choose_with_edge_cases(rng, offset, [offset // 2]),
            _random_payload(rng, sent_at),
            event_key=_choose_with_edge_cases(rng, "a", [None, *CITIES], share=0.5),
            kafka_partition=_choose_with_edge_cases(rng, 0, [1, 2]),
            kafka_timestamp=_choose_with_edge_cases(
                rng, sent_at, [sent_at - 14 * HOUR]
            ),
            ingested_at=sent_at.replace(second=0) + MINUTE,
        )
        rows[row["kafka_partition"], row["kafka_offset"], row["ingested_at"]] = row
    return _with_duplicates(rng, list(rows.values()))


def _silver_rows(rng: Random, step: timedelta, odd_codes: list) -> list[dict]:
    rows = []
    for city in [*CITIES, "unlisted"]:
        time = utc_time("20:00", rng.choice([-2, 0, 1]))
        temperature = 10.0
        for _ in range(60):
            time += _choose_with_edge_cases(
                rng, step, [0 * step, MILLISECOND, HOUR, HOUR + MINUTE], share=0.04
            )
            temperature = _choose_with_edge_cases(
                rng, temperature, [10.0, 20.0, 20.1, 0.0, -0.0], share=0.15
            )
            measures = {name: _random_number(rng) for name in schemas.MEASURES} | {
                "temperature_c": _choose_with_edge_cases(
                    rng, temperature, _EDGE_CASE_NUMBERS
                ),
                "precipitation_mm": _choose_with_edge_cases(
                    rng, 0.0, [_random_number(rng, 0, 4)], share=0.3
                ),
                "weather_code": _choose_with_edge_cases(
                    rng, rng.choice([0, 3, 61, 71]), odd_codes
                ),
                "wind_direction_deg": _choose_with_edge_cases(
                    rng, 11.25 * rng.randint(0, 33), _EDGE_CASE_NUMBERS
                ),
            }
            row = building.make_observation(
                city, time, display_name=city.upper(), **measures
            )
            row["observation_date"] += (
                _choose_with_edge_cases(rng, 0, [-1, 1], share=0.03) * DAY
            )
            rows.append(
                {
                    name: _choose_with_edge_cases(rng, value, [None], 0.02)
                    for name, value in row.items()
                }
            )
    rows.append(
        building.make_observation("a", datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))
    )
    return _with_duplicates(rng, rows)


def _gold_rows(rng: Random) -> list[dict]:
    rows = []
    for city in [*CITIES, "unlisted"]:
        time = utc_time("00:00", -30 if city == "a" else -2)
        while (
            time := time + _choose_with_edge_cases(rng, 1, [2, 7, 8], share=0.05) * HOUR
        ) < utc_time("06:00", 1):
            overrides = {
                "min_temperature_c": _random_number(rng, 10, 12),
                "max_temperature_c": _choose_with_edge_cases(
                    rng, _random_number(rng, 10, 15), [10.0], share=0.9
                ),
                "avg_humidity_pct": _random_number(rng, 0, 100),
                "total_precipitation_mm": _choose_with_edge_cases(
                    rng, 0.0, [_random_number(rng, 0, 1)], share=0.35
                ),
                "avg_wind_speed_kmh": _random_number(rng),
                "max_wind_speed_kmh": _random_number(rng),
                "display_name": _choose_with_edge_cases(rng, city.upper(), [None]),
                "updated_at": _choose_with_edge_cases(
                    rng, utc_time("02:00", 1), [None]
                ),
            }
            rows.append(
                building.make_gold_row(city, time, _random_number(rng), **overrides)
            )
    rows.append(building.make_gold_row("a", datetime(1969, 12, 31, 23, tzinfo=UTC)))
    return rng.sample(rows, len(rows))
