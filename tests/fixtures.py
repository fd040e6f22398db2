"""Small hand-written inputs with known answers.

The ticks, symbols and prices below are made up for the tests.
"""

import datetime as dt

# Twelve landed messages covering the decoding, deduplication and time rules.
BRONZE_LINES = [
    '{"symbol":"QORB","timestamp":"2026-03-17 11:45:00","open":73.18,"high":74.6,"low":72.9,"close":74.05,"volume":318200}',
    '{"symbol":"QORB","timestamp":"2026-03-17 11:45:00","open":73.18,"high":74.6,"low":72.9,"close":74.05,"volume":318200}',
    '{"volume":318200,"close":74.05,"low":72.9,"high":74.6,"open":73.18,"timestamp":"2026-03-17 11:45:00","symbol":"QORB"}',
    '{"symbol":"QORB","timestamp":"2026-03-17 11:45:00","open":73.18,"high":75.0,"low":72.9,"close":74.8,"volume":322900}',
    '{"symbol":"QORB","timestamp":"2026-03-17T11:45:00","open":73.18,"high":74.6,"low":72.9,"close":74.05,"volume":318200}',
    '{"symbol":"VELN","timestamp":"2026-03-17 00:00:00-04:00","open":400.0,"high":404.0,"low":399.0,"close":402.0,"volume":1000}',
    '{"symbol":"VELN","timestamp":"2026-03-18 00:00:00-04:00","open":402.0,"high":410.0,"low":401.0,"close":408.0,"volume":null}',
    '{"timestamp":"2026-03-17 11:45:00","open":1.0,"high":2.0,"low":0.5,"close":1.5,"volume":10}',
    '{"symbol":"TRUX","timestamp":"junk","open":150.0,"high":151.0,"low":149.0,"close":150.5,"volume":500}',
    '{"symbol":"DAPI","timestamp":"2026-03-17 11:45:00","open":180.0,"high":181.0,"low":179.0,"close":NaN,"volume":700}',
    '{"symbol":"0700","timestamp":"2026-03-17 00:00:00+08:00","open":300.0,"high":305.0,"low":298.0,"close":303.0,"volume":900}',
    '{"symbol":"QORB","close":',
]

# Expected gold summary of those lines: symbol -> (mean close, max high, min low, count).
SUMMARY = {
    None: (1.5, 2.0, 0.5, 1),
    "0700": (303.0, 305.0, 298.0, 1),
    "QORB": (74.3, 75.0, 72.9, 3),
    "DAPI": (float("nan"), 181.0, 179.0, 1),
    "TRUX": (150.5, 151.0, 149.0, 1),
    "VELN": (405.0, 410.0, 399.0, 1),
}

LANDED_AT = dt.datetime(2026, 3, 17, 15, 0, tzinfo=dt.timezone.utc)


def bronze_rows(lines=BRONZE_LINES):
    """Bronze envelope rows for message lines (routing left to the test)."""
    return [(line, LANDED_AT, "bronze/x/label.json", "x") for line in lines]
