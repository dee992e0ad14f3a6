"""Generate a small test snapshot that consists mostly of edge cases.

All data is synthetic, including the deliberately malformed strings.
"""

from __future__ import annotations

import calendar
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.helpers import (
    to_decimal,
    day,
    parse_utc_timestamp,
    month_starts,
    make_monthly_rows,
    write_snapshot,
)

FEATURES = ["CREDIT", "ACTIVITY", "CLAIMS", "PAYROLL", "INDUSTRY"]
EDGE_CASE_CODES = [
    "credit",
    "CREDIT ",
    " PADDED ",
    'A,"B"',
    "TWO\r\nLINES",
    "Ünï😀",
    "",
    "#X\\",
    "BAR|",
]
VALID_NUMBERS = [
    "1",
    " 2.5 ",
    "-3.00005",
    "+4.00004999",
    ".5",
    "6.",
    "7e-05",
    "4E-5",
    "1.5e+3",
    "-0",
    "007",
    "99999999.99994",
]
MISSING_NUMBERS = [None, "", " ", ".", "NaN", " NaN "]
INVALID_NUMBERS = [
    "1,204.5",
    "inf",
    "nan",
    "1d",
    "0x10",
    "\t1",
    "1\n",
    "١٢",
    "1e",
    "--",
    "1e15",
    "-.",
]
INVALID_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-2-3",
    "0000-01-01",
    "2020-01-01T00",
    "2020-01-01\n",
]


def _month_end(start: date) -> date:
    return start.replace(day=calendar.monthrange(start.year, start.month)[1])


def _generate_business_cycle(
    rng: Random, start_month: str, num_months: int
) -> dict[str, dict[date, float | None]]:
    """Generate the core series for an economy with a downturn every few years."""
    dates = month_starts(start_month, num_months)
    period = rng.uniform(3, 7)
    phase = rng.uniform(0, 6)
    stress = [
        math.sin(n / period + phase) + rng.gauss(0, 0.2) for n in range(num_months)
    ]

    def make_noisy_series(
        level: float, slope: float, decimals: int
    ) -> dict[date, float | None]:
        values = [
            round(level + slope * (s + rng.gauss(0, 0.8)), decimals) for s in stress
        ]
        return dict(zip(dates, values))

    return {
        "REGIME": {obs_date: int(s > 0.8) for obs_date, s in zip(dates, stress)},
        "TRIGGER": {
            obs_date: round(max(s - 0.55, 0), 1) for obs_date, s in zip(dates, stress)
        },
        "TERM2Y": make_noisy_series(0.5, -0.5, 1),
        "CREDIT": make_noisy_series(2, rng.choice([-0.3, 0.5]), 1),
        "ACTIVITY": make_noisy_series(0, rng.choice([-1, 0.2]), 0),
        "CLAIMS": make_noisy_series(300_000, 20_000, -3),
        "PAYROLL": make_noisy_series(5000, -40, 2),
        "INDUSTRY": make_noisy_series(100, -3, 4),
        "JOBLESS": make_noisy_series(5, 1, 1),
        "OUTPUT": {
            obs_date: v
            for obs_date, v in make_noisy_series(900, -9, 1).items()
            if obs_date.month % 3 == 1
        },
    }


def _generate_economies(rng: Random) -> dict[int, dict[str, dict[date, float | None]]]:
    economies = {
        economy_id: _generate_business_cycle(rng, "2016-01", 114)
        for economy_id in range(1, 12)
    }
    economies[1] = _generate_business_cycle(rng, "1985-03", 200)
    economies[1]["REGIME"] |= dict(
        zip(month_starts("1885-01", 9, 120), [1, 0, 0, 1, 0, 1, 1, 0, 1])
    )
    for code in EDGE_CASE_CODES:
        dates = (day("1988-01-01") + timedelta(rng.randrange(5000)) for _ in range(25))
        economies[1][code] = {
            obs_date: rng.choice([0, 0, -2, 1.005, None, 100]) for obs_date in dates
        }
    economies[1]["HUGE"] = {
        obs_date: 9_999_999_000 + rng.randrange(4) / 10_000
        for obs_date in month_starts("1989-01", 150)
    }

    economies[2] = {
        code: {_month_end(obs_date): value for obs_date, value in series.items()}
        for code, series in economies[2].items()
    }
    economies[2]["MOOD"] = {
        day("2019-08-01") + timedelta(n): rng.randrange(-2, 3) for n in range(300)
    }
    for series in economies[3].values():
        for obs_date in rng.sample(sorted(series), len(series) // 3):
            series[obs_date] = None
        for obs_date in rng.sample(sorted(series), len(series) // 4):
            del series[obs_date]
    economies[3]["NEVER"] = dict.fromkeys(month_starts("2014-05", 3))
    for code in FEATURES:
        economies[4][code] = dict.fromkeys(economies[4][code], 0.1)
    economies[5]["PAYROLL"] = {
        obs_date: 3 * v + 7 for obs_date, v in economies[5]["INDUSTRY"].items()
    }
    economies[5]["CREDIT"] = {day("2016-01-01"): 1.1, day("2024-06-01"): 2.2}
    economies[6]["CLAIMS"] = economies[6]["CREDIT"] = economies[6]["INDUSTRY"]
    economies[6]["INDUSTRY"] = economies[6]["JOBLESS"]
    del economies[7]["TRIGGER"], economies[7]["TERM2Y"]
    del economies[8]["PAYROLL"], economies[8]["REGIME"]
    for code in FEATURES:
        economies[9][code] = {
            d: v for d, v in economies[9][code].items() if d < day("2024-01-01")
        }
    economies[9]["PAYROLL"] = {day("2017-07-19"): 1}
    flags = [
        None,
        None,
        0,
        0,
        None,
        0,
        0.5,
        1,
        1.4999,
        1.5,
        -0.5,
        None,
        1,
        9_999_999_999.5,
    ]
    economies[10]["REGIME"] = {
        obs_date: rng.choice(flags) for obs_date in month_starts("2017-01", 60)
    }
    economies[10]["REGIME"] |= {day("2025-06-01"): 0, day("2025-09-14"): 1}
    economies[11]["REGIME"] = dict.fromkeys(economies[11]["REGIME"], 1)

    economies[12] = _generate_business_cycle(rng, "1975-01", 60)
    economies[13] = _generate_business_cycle(rng, "2025-03", 1)
    economies[14] = _generate_business_cycle(rng, "2024-01", 11)
    economies[-(2**40)] = _generate_business_cycle(rng, "2023-01", 21)
    return economies


def _generate_series_feeds(
    rng: Random, indicators: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    codes = [*EDGE_CASE_CODES, "X" * 20, "X" * 21, *(f"NEW_{i}" for i in range(40))]
    series_keys = [(rng.choice([1, 2, 99]), code) for code in codes]
    series_keys += [row[1:3] for row in rng.sample(indicators, 40)]
    info_rows = []
    for request_no in rng.sample(range(-50, 2**40, 2**28), 110):
        info_rows += rng.choice([1, 1, 2]) * [
            (
                request_no,
                *rng.choice(series_keys),
                rng.choice(
                    [None, "😀" * 200, "😀" * 201, "", *[f" Title {request_no} "] * 8]
                ),
                rng.choice([None, "f" * 31, *["Monthly"] * 12]),
                rng.choice([None, "u" * 51, *["u" * 50] * 8]),
                rng.choice([None, "s" * 41, *["Adjusted"] * 12]),
                rng.choice(
                    [None, " 2020-01-01", "2021-02-30", "", *["1492-10-12"] * 12]
                ),
                "whenever",
                rng.choice([None, "", 'line\nbreak, "quote" \\ 日本語 ']),
            )
        ]

    value_rows = []
    for economy_id, code in rng.sample(series_keys, 80):
        dates = month_starts(
            rng.choice(["1899-11", "2024-12", "2025-10", "2025-10"]), 8
        )
        raw_values = rng.choice(
            [MISSING_NUMBERS, *[VALID_NUMBERS * 3 + MISSING_NUMBERS] * 9]
        )
        history = [
            (rng.choice(["%s", " %s "]) % obs_date, rng.choice(raw_values))
            for obs_date in dates
        ]
        history += rng.choice(
            [
                [],
                [],
                [(rng.choice(INVALID_DATES), "."), (str(dates[0]), None)],
                [(rng.choice(INVALID_DATES), "1")],
                [("2026-09-01", rng.choice([*INVALID_NUMBERS, "9999999999.99995"]))],
                [history[0]],
            ]
        )
        value_rows += [(economy_id, code, *row) for row in history]
    return info_rows, value_rows


def _generate_market_data(rng: Random) -> tuple[list[tuple], list[tuple], list[tuple]]:
    symbols = ["^a", "^B", "^B ", 'É,"', *(f"^T{i}" for i in range(20))]
    tickers = [
        (
            symbol,
            rng.choice([2, 2, 3, 8, 10, 77]),
            rng.choice(["equity", "equity", "volatility", "sector", "Equity"]),
            rng.choice([None, f"Index {symbol}"]),
            None,
            rng.choice([None, day("2025-07-03")]),
        )
        for symbol in symbols
    ]
    prices, bars = [], []
    for symbol in [*symbols[:-3], "^UNLISTED"]:
        start = day("2016-01-01") + timedelta(rng.randrange(2000))
        trade_dates = {
            start + timedelta(rng.randrange(1400))
            for _ in range(rng.choice([1, 4, 200]))
        }
        for trade_date in sorted(trade_dates | {day("2025-07-01")}):
            close = to_decimal(
                rng.choice([None, 0, -1, 1, 1, 1.005, 100, 99_999_999, rng.random()])
            )
            prices.append((symbol, trade_date, close, close, close, close, close, 1))

    for symbol in [*symbols[1:], "^unknown"]:
        for download_index in range(rng.choice([1, 1, 2])):
            fetched_at = parse_utc_timestamp("2025-10-01") + timedelta(
                hours=rng.choice([0, download_index + 1, 9])
            )
            rows = [(rng.choice(["Ticker", " Ticker "]), *[symbol] * 6)]
            for offset in range(rng.choice([0, 1]), rng.choice([0, 5, 5, 5, 5])):
                raw_prices = rng.choices(VALID_NUMBERS + MISSING_NUMBERS, k=5)
                volume = rng.choice(["1", " 02 ", str(2**63 - 1), *MISSING_NUMBERS])
                raw_values = rng.choice([[*raw_prices, volume], ["1"] * 6])
                rows.append((str(day("2025-07-01") + timedelta(offset)), *raw_values))
            rows += rng.choice(
                [
                    *[[]] * 6,
                    [rows[-1]],
                    [(rng.choice(INVALID_DATES), *["1"] * 6)],
                    [("2025-07-02", rng.choice(INVALID_NUMBERS), *["1"] * 5)],
                    [("2025-08-01", *["1"] * 4, "99999999.99995", "1")],
                    [
                        (
                            "2025-08-01",
                            *["1"] * 5,
                            rng.choice(["1.0", "-1", "+1", str(2**63)]),
                        )
                    ],
                ]
            )
            bars += [(symbol, fetched_at, *row) for row in rows]
    return tickers, prices, bars


def _updates(rng: Random, indicators: list[tuple]) -> list[tuple]:
    series_keys = [row[1:3] for row in indicators] + [
        (1, "trigger"),
        (7, "TRIGGER"),
        (8, "REGIME"),
    ]
    series_keys += [
        (2, "REGIME"),
        (10, "REGIME"),
        (5, "CREDIT"),
        (2, "TERM2Y"),
        (50, "REGIME"),
    ] * 12
    dates = [
        *month_starts("2025-04", 17),
        day("2025-08-31"),
        day("2019-05-01"),
        day("2015-02-11"),
    ]
    boundary_timestamps = [
        "2025-06-20",
        "2025-07-31T23:59:59.999999",
        "2025-08-01",
        "2025-11-30T13:00",
        "2026-07-01",
    ]
    updates = []
    for update_id in rng.sample(range(10**6), 700):
        released_at = parse_utc_timestamp(rng.choice(boundary_timestamps)) + timedelta(
            days=rng.choice([0, 0, 3, 45])
        )
        delay = timedelta(days=rng.choice([0, 1, 70]), microseconds=rng.choice([0, 1]))
        value = to_decimal(rng.choice([None, 0, 0, 1, 1, 0.5, 0.4999, -0.0001, 101.5]))
        message = (update_id, *rng.choice(series_keys), rng.choice(dates), value)
        updates += [(*message, released_at, released_at + delay)] * rng.choice(
            [1, 1, 1, 3]
        )
    return updates


def write(folder: Path, seed: int = 7) -> str:
    """Write the snapshot to ``folder`` and return its path."""
    rng = Random(seed)
    indicators, observations = [], []
    for economy_id, series_by_code in _generate_economies(rng).items():
        for code, series in series_by_code.items():
            indicator_id = 3 * len(indicators) + 1
            notes = rng.choice([None, "", 'a "note",\nover two lines', "長" * 40_000])
            name = rng.choice(["Same name", f"{code} 😀 ", "x" * 200])
            indicators.append(
                (
                    indicator_id,
                    economy_id,
                    code,
                    name,
                    "Bureau",
                    "Daily",
                    None,
                    "",
                    None,
                    notes,
                )
            )
            observations += [
                (economy_id, indicator_id, code, obs_date, to_decimal(v))
                for obs_date, v in series.items()
            ]
    # Add a duplicate series, one without observations, and one missing from the dimension table.
    indicators.append(
        (9000, 2, "TERM2Y", "Listed again", "Bureau", "Daily", *[None] * 4)
    )
    indicators.append(
        (
            9001,
            50,
            "REGIME",
            "Not yet",
            "Bureau",
            "Daily",
            "",
            "",
            day("1854-12-01"),
            "",
        )
    )
    observations += make_monthly_rows("ORPHAN", "2018-01", [1, 2, 3], economy=2, key=-1)

    info_rows, value_rows = _generate_series_feeds(rng, indicators)
    tickers, prices, bars = _generate_market_data(rng)
    tables = {
        "dim_indicators": indicators,
        "fact_macro_observations": observations,
        "dim_tickers": tickers,
        "fact_market_prices": prices,
        "indicator_groups": [
            ("TERM2Y", "yield curve/2=y"),
            ("CREDIT", "credit"),
            ("CLAIMS", "labor"),
            ("JOBLESS", "labor"),
            ("INDUSTRY", "production"),
            ("MOOD", "007"),
            ("HUGE", ""),
            ("OUTPUT", "not studied"),
            ("ABSENT", "without rows"),
        ],
        "raw_series_info": info_rows,
        "raw_series_values": value_rows,
        "raw_market_bars": bars,
        "observation_updates": _updates(rng, indicators),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_snapshot(folder, **tables)
