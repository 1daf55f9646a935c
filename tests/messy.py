"""Small synthetic raw tables for tests, in which most rows contain malformed or edge-case values."""

from __future__ import annotations

import json
import random
from datetime import date

from cotista.settings import INVESTOR_PROFILES

EDGE_CASE_DATES = [
    date(1969, 12, 29),
    date(2020, 12, 31),
    date(2021, 3, 1),
    date(2027, 1, 1),
]
BAD_DATES = [None, "", "s/d", "2023-02-30", "17/08/2022"]
BAD_DATES += ["2024-1-5", "2024-01-05T10", "\t2024-01-05"]
BAD_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "12d",
    "1.234,56",
    "1e3",
    ".5",
    "5.",
    "1 000",
    "\u0663",
]
FUND_NAMES = {
    "11.111.111/0001-11": "Alfa",
    " 11.111.111/0001-11": "Alfa",
    "22.222.222/0001-22": " Beta\u00a0",
    "33.333.333/0001-33": "\u2003\t",
    "44.444.444/0001-44": " 99.999.999/0001-99\n",
    "55555555000155 ": "55555555000155",
    "66.666.666/0001-66": None,
    "": "Empty id",
    "\U0001f600": "Astral",
    "\uff21": "Wide",
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the unpacked raw tables by name, skewed toward one customer, fund and ticker."""
    rng = random.Random(seed)
    return {
        "internal_funds": _generate_products(),
        "internal_customers": _generate_customers(rng),
        "internal_accounts": _generate_accounts(rng),
        "internal_transactions": _generate_transactions(rng),
        "fund_daily_reports": _generate_reports(rng),
        "fund_registry": _generate_registry(rng),
        "indicator_responses": _generate_responses(rng),
        "market_quotes": _generate_quotes(rng),
    }


def _random_date(rng: random.Random) -> date:
    if rng.random() < 0.05:
        return rng.choice(EDGE_CASE_DATES)
    return date(
        rng.choice([2025, 2026]), rng.randint(1, 12), rng.choice([1, 2, 15, 28])
    )


def _random_date_string(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BAD_DATES)
    return rng.choice(["{}", "{}", " {}  "]).format(_random_date(rng))


def _random_number_string(rng: random.Random, low: float, high: float) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(BAD_NUMBERS)
    text = f"{rng.uniform(low, high):.{rng.choice([0, 2, 3, 7])}f}"
    return rng.choice([text, text.replace(".", ","), f" {text} "])


def _generate_products() -> list[dict]:
    columns = ("fund_key", "fund_name", "fund_type", "risk_bucket", "ticker")
    rows = [
        ("RF", "Fixed", "Renda Fixa", "Baixo", None),
        ("RF2", None, "Renda Fixa", "Medio", None),
        ("IM", "Listed", "FII", "Medio-alto", "ZQRI11.SA"),
        ("IM2", "Listed twin", "FII", "Medio-alto", "ZQRI11.SA"),
        ("AC", "Never quoted", "Acoes", "Alto", "NONE.SA"),
        ("NV", "Untyped", None, None, None),
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _generate_customers(rng: random.Random) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "customer_name": rng.choice(
                [None, "", ' "a", b\\\r\n', "Zoë \U0001f600", "x" * 5000]
            ),
            "investor_profile": rng.choice([*INVESTOR_PROFILES, "moderado ", None]),
            "city": rng.choice(["Recife", "Recife", "recife", "São Paulo", "", None]),
            "state": rng.choice(["PE", "PE", "SP", None]),
            "birth_date": _random_date_string(rng),
            "signup_date": _random_date_string(rng),
        }
        for customer_id in range(-2, 40)
    ]


def _generate_accounts(rng: random.Random) -> list[dict]:
    return [
        {
            "account_id": account_id,
            "customer_id": rng.choice([account_id, account_id, None, 999]),
            "account_open_date": _random_date_string(rng),
            "channel": rng.choice(["App", "Web", "web", None]),
        }
        for account_id in range(30)
    ]


def _generate_transactions(rng: random.Random) -> list[dict]:
    versions = {}
    for _ in range(900):
        key = (
            rng.choice([rng.randrange(700), rng.randrange(-3, 3) * 2**61 // 3]),
            _random_date(rng),
        )
        customer_id = rng.choice([1, 1, None, 999, *rng.choices(range(-2, 36), k=4)])
        versions[key] = {
            "transaction_id": key[0],
            "export_date": key[1],
            "account_id": rng.choice(
                [customer_id, customer_id, None, rng.randrange(35)]
            ),
            "customer_id": customer_id,
            "fund_key": rng.choice(
                ["RF", "RF", "RF2", "IM", "IM2", "AC", "NV", "rf", "", None]
            ),
            "transaction_date": _random_date_string(rng),
            "transaction_type": rng.choice(
                ["Aplicacao", "Resgate"] * 3 + ["Aplicação", "", None]
            ),
            "amount": rng.choice(
                [_random_number_string(rng, -500, 9000)] * 9 + ["0", "9" * 24]
            ),
        }
    return [
        row for row in versions.values() for _ in range(rng.choice([1, 1, 1, 2, 3]))
    ]


def _generate_reports(rng: random.Random) -> list[dict]:
    fund_ids = [*FUND_NAMES, "77.777.777/0001-77", None] + ["11.111.111/0001-11"] * 6
    rows = [
        {
            "report_seq": report_seq,
            "source_month": _random_date(rng).replace(day=1),
            "cnpj_fundo": rng.choice(fund_ids),
            "dt_comptc": _random_date_string(rng),
            "vl_total": _random_number_string(rng, 0, 1e6),
            "vl_quota": _random_number_string(rng, 9000, 11000),
            "vl_patrim_liq": _random_number_string(rng, -1e3, 10 ** rng.randint(2, 13)),
            "captc_dia": _random_number_string(rng, 0, 1e4),
            "resg_dia": _random_number_string(rng, 0, 1e4),
            "nr_cotst": rng.choice(["4", "4.0", "+12,00", "7.5", "9" * 20, None]),
        }
        for report_seq in rng.sample(range(-(10**15), 10**15), 1500)
    ]
    for row in rows:
        if row["cnpj_fundo"] == "22.222.222/0001-22" and rng.random() < 0.1:
            row["vl_quota"] = rng.choice(["0", "-3,5"])
        if row["cnpj_fundo"] == "\uff21":
            row["vl_quota"] = "2"
    return rows


def _generate_registry(rng: random.Random) -> list[dict]:
    entries = [
        *FUND_NAMES.items(),
        (None, "No id"),
        *((fund_id, "Renamed") for fund_id in FUND_NAMES),
    ]
    rows = [
        {
            "registry_seq": registry_seq,
            "cnpj_fundo": fund_id,
            "denom_social": name,
            "sit": rng.choice(["CANCELADA", None]),
            "classe": rng.choice(["Ações", "Ações", "Cambial", None]),
            **{
                column: _random_date_string(rng)
                for column in ("dt_reg", "dt_const", "dt_cancel")
            },
        }
        for registry_seq, (fund_id, name) in enumerate(entries)
    ]
    return rng.sample(rows, len(rows))


def _generate_responses(rng: random.Random) -> list[dict]:
    def random_entry():
        date_string = rng.choice(
            [f"{_random_date(rng):%d/%m/%Y}"] * 6
            + ["31/02/2025", "1/2/2025", "2025-01-02"]
        )
        observation = {
            "data": date_string,
            "valor": _random_number_string(rng, 0, 2),
            "x": [1],
        }
        return rng.choice([observation] * 8 + [None, 5, {}])

    valid_entry = '{"data": "05/05/2022", "valor": "9"}'
    bodies = [json.dumps([random_entry() for _ in range(20)]) for _ in range(15)]
    bodies += [
        None,
        "",
        "[]",
        valid_entry,
        f"[{valid_entry}",
        f"[{valid_entry}] x",
        "<html>",
    ]
    bodies += [f"[{valid_entry}]".replace('"', "'")]
    return [
        {
            "response_id": response_id,
            "series_code": 11 if response_id > 14 else (11, 433, 7)[response_id % 3],
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]


def _generate_quotes(rng: random.Random) -> list[dict]:
    def random_close_price():
        return rng.choice(
            [rng.uniform(50, 150)] * 12 + [None, float("nan"), float("-inf")]
        )

    def random_closes():
        tickers = rng.choices(["ZQRI11.SA", "^ZQBX", "^ZQBX", None], k=rng.randrange(4))
        other_quote = {
            "ticker": "OTHER",
            "adj_close": rng.choice([random_close_price(), 0.0, -1.0]),
        }
        return [
            {"ticker": ticker, "adj_close": random_close_price()} for ticker in tickers
        ] + [other_quote, None]

    return [
        {
            "quote_id": quote_id,
            "quote_time": rng.choice(
                [_random_date_string(rng), f"{_random_date(rng)}T23:30:00-03:00"]
            ),
            "closes": rng.choice(
                [random_closes(), random_closes(), random_closes(), [], None]
            ),
            "single_close": random_close_price(),
        }
        for quote_id in range(300)
    ]
