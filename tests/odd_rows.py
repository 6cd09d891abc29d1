"""Generators for small random tables with many nulls, duplicates, ties and malformed values.

All data, including names and tax IDs, is synthetic.
"""

import json
import random
from decimal import Decimal

from tests.helpers import ts_at

COMPANIES = (1, 2, 3, 4, 5, 6)
UUID_PREFIX = "0123abcd-0000-4000-8000-00000000000"
IDS = [f"{UUID_PREFIX}{n}" for n in range(6)] + [
    f"{UUID_PREFIX}1".upper(),
    f"{UUID_PREFIX}2".replace("-", ""),
]
IDS += ["unknown"]
NAMES = [
    *(
        "Ana",
        "Ana ",
        "\u3000Ana\n",
        "ANA",
        "José",
        "Jose",
        "Jose\u0301",
        "Rui  Sá",
        "Rui Sá",
    ),
    *('D\'Or "Zé" \\ 100%', "😀 Loja", "\uffee Loja", "", " \xa0", None),
]
AMOUNTS = [
    *(
        "R$ 1.234,56",
        "R$\xa010,00",
        "10",
        "10.0",
        "-3,005",
        "1e2",
        "0,00",
        "9999999999999999,99",
    ),
    *("12345678901234567,00", "-R$ 5,00", "NaN", "", " ", None),
]
DATES = [
    *("2025-06-30", "2025-06-30T23:30:00-03:00", "2025-07-01T02:30:00Z"),
    *("2025-05-31", "2025-05-30"),
    *(
        "2025-04-01 10:00:00.5",
        "2025-03-31",
        " 2018-01-01 ",
        "2017-12-31",
        "2024-02-29T00:00:00",
    ),
    *("2024-12-31", "2024-02-30", "05/03/2024", "", None),
]
PATHS = [
    "/a/x.xlsx",
    "/a/X.xlsx",
    "/b/x.xlsx",
    "/a/b/[1], ç",
    "/top",
    "bare",
    "/a/b",
    "/c/",
]
FOLDERS = ["/a", "/b", "/", "", "/c"]


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    builders = (
        *(
            receivables,
            people,
            api_pages,
            rosters,
            roster_responses,
            debtor_history,
            debtor_notes,
        ),
        *(watch_manifest, file_crawls, observations, change_events, refund_workbook),
    )
    return {builder.__name__: builder(rng) for builder in builders}


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _receivable_item(rng):
    customer_id = rng.choice(IDS)
    customer_variants = [{"id": customer_id, "nome": rng.choice(NAMES)}] * 6 + [
        {"x": [1], "id": customer_id}
    ]
    return {
        "id": rng.choice([f"{UUID_PREFIX[:-1]}{rng.randrange(40):02}", *IDS]),
        "status": rng.choice(
            ["ATRASADO"] * 8 + ["RECEBIDO", "atrasado", "ATRASADO ", None]
        ),
        "categoria": rng.choice(["Venda", "Frete", None]),
        "cliente": rng.choice(
            [*customer_variants, {}, {"id": None}, customer_id, 4711, None]
        ),
        "valor_total": rng.choice([None, rng.choice(AMOUNTS)]),
        **{name: rng.choice(AMOUNTS) for name in ("total", "pago", "nao_pago")},
        **{
            f"data_{name}": rng.choice(DATES)
            for name in ("vencimento", "criacao", "alteracao")
        },
    }


def _person_item(rng):
    return {
        "uuid": rng.choice([*IDS[:5], "unknown", None]),
        "nome": rng.choice(NAMES),
        "documento": rng.choice(
            ["123.456-78", "12345678", "000.000-00", "n/a", "98", None, None]
        ),
        "ativo": rng.choice([True, False, None]),
    }


def receivables(rng):
    rows = [
        {**_receivable_item(rng), "company_id": rng.choice(COMPANIES[:5])}
        for _ in range(300)
    ]
    for row in rows:
        row["cliente"] = rng.choice(
            [json.dumps(row["cliente"])] * 20 + ['{"id": "cut', None]
        )
    return _add_duplicates(rng, rows)


def people(rng):
    profiles = ["CLIENTE"] * 6 + ["FORNECEDOR", "cliente", None]
    rows = [
        {
            **_person_item(rng),
            "company_id": company,
            "tipo_perfil": rng.choice(profiles),
        }
        for company in COMPANIES[1:]
        for _ in range(rng.randrange(5, 14))
    ]
    return _add_duplicates(rng, rows)


def api_pages(rng):
    bad_responses = [
        (500, "falha"),
        (429, '{"itens": []}'),
        (200, None),
        (200, '{"itens": [{"id"'),
    ]
    bad_responses += [(200, "[]"), (200, '{"itens": {}}'), (200, '{"itens": ""}')]
    rows = []
    for company in COMPANIES[:5]:
        for pulled_at in rng.sample(
            [
                ts_at(-90_000),
                ts_at(-200),
                ts_at(-50),
                ts_at(10),
                ts_at(130),
                ts_at(400),
            ],
            4,
        ):
            for endpoint, make_item in (
                ("receivables", _receivable_item),
                ("people", _person_item),
            ):
                n_pages = rng.randrange(4)
                for page_no in range(
                    rng.choice([1] * 9 + [0]), n_pages + rng.choice([2, 2, 2, 3])
                ):
                    items = [
                        rng.choice([make_item(rng)] * 15 + [7, "x", None, {}])
                        for _ in range(5)
                    ]
                    body = json.dumps({"itens": items}, ensure_ascii=rng.random() < 0.5)
                    if page_no == n_pages + 1:
                        body = rng.choice(['{"itens": [ ]}', '{"itens": null}', "{}"])
                    response = (
                        rng.choice(bad_responses)
                        if rng.random() < 0.06
                        else (200, body)
                    )
                    if rng.random() > 0.03:
                        rows.append((company, pulled_at, endpoint, page_no, *response))
    return _add_duplicates(rng, [*rows, (1, ts_at(-100), "products", 1, 200, "{}")])


def rosters(rng):
    schema_with_title = '{"Z": {"type": "number"}, "Cód. / Nome": {"type": "title"}, "A": {"title": {}}}'
    property_schemas = [
        schema_with_title,
        schema_with_title,
        '{"inadimplente?": {"type": 5}, "Cód. / Nome": {"title": null}, "Inadimplente?": []}',
        *rng.sample(["{}", None, "[1]", '{"cut', '{"": {"type": "title"}}'], 2),
    ]
    rng.shuffle(property_schemas)
    ids = [f" {{{UUID_PREFIX}0}} ", "A" * 32, f"lista-{'0' * 32}", None]
    return [
        (company, rng.choice(ids), properties, rng.choice([None, "", "Cód. / Nome"]))
        for company, properties in zip(COMPANIES[1:], property_schemas)
    ]


def _random_roster_entry(rng):
    name = rng.choice(NAMES[:-1])
    title_parts = [
        {"plain_text": name[:2]},
        {"text": {"content": "x"}},
        {"plain_text": 5},
    ]
    title_parts += [{"plain_text": name[2:]}, None]
    status_parts = [
        {"plain_text": text}
        for text in rng.choice([["Sim"], ["N", "ão"], ["Sim "], []])
    ]
    properties = {
        "Ü": rng.choice([{"number": 1.5}, "text", None]),
        "Cód. / Nome": rng.choice(
            [{"title": title_parts}] * 6 + [title_parts, {"title": name}, None]
        ),
        rng.choice(["Inadimplente?"] * 3 + ["b"]): rng.choice(
            [{"rich_text": status_parts}] * 4 + [True]
        ),
    }
    properties_json = rng.choice([json.dumps(properties)] * 12 + [None, "[]", '{"cut'])
    return rng.choice(
        [(f"p{rng.randrange(25)}", properties_json)] * 10
        + [(None, properties_json), None]
    )


def roster_responses(rng):
    rows = []
    for company in (*COMPANIES[:5], *range(10, 25)):
        n_pages = rng.randrange(1, 5)
        for page_no in range(1, n_pages + 1):
            start_cursor = rng.choice([f"c{page_no - 1}"] * 9 + ["", None])
            next_cursor = rng.choice([f"c{page_no}"] * 9 + ["", None])
            results = rng.choice(
                [[_random_roster_entry(rng) for _ in range(4)]] * 9 + [[], None]
            )
            has_more = page_no < n_pages or rng.choice([False, False, None, True])
            if rng.random() > 0.08:
                rows.append(
                    (company, page_no, start_cursor, results, has_more, next_cursor)
                )
    return _add_duplicates(rng, rows)


def debtor_history(rng):
    balances = [Decimal("10.50"), Decimal("-3"), Decimal("200"), None]
    sheets = [1, 2, 3, 5, 6, 7]
    rows = [
        (
            rng.choice(COMPANIES[1:]),
            rng.choice(sheets),
            rng.choice(NAMES),
            rng.choice(balances),
        )
        for _ in range(170)
    ]
    return _add_duplicates(rng, rows)


def debtor_notes(rng):
    timestamps = [None, ts_at(0), ts_at(0), ts_at(86_400 * 20)]
    texts = ["call", "wait", " ", None]
    return [
        (
            note_id,
            rng.choice(COMPANIES),
            rng.choice(NAMES),
            rng.choice(texts),
            rng.choice(timestamps),
        )
        for note_id in rng.sample(range(1000), 120)
    ]


def watch_manifest(rng):
    return [
        (company, ordinal, rng.choice(PATHS))
        for company in COMPANIES[:5]
        for ordinal in rng.sample(range(50), 6)
    ]


def file_crawls(rng):
    contents = [b"one", b"one", b"two", b"", None]
    return [
        (
            company,
            crawl_no,
            path,
            (path in FOLDERS) ^ (rng.random() < 0.1),
            3,
            rng.choice(contents),
        )
        for company in COMPANIES[1:]
        for crawl_no in (2, 3, 5, 8)
        for path in PATHS + FOLDERS
        if rng.random() < 0.75
    ]


def observations(rng):
    event_types = ["modified", "modified", "poll", "start"]
    digests = ["A", "A", "A", "B", "a", None, None]
    rows = [
        (
            seq,
            rng.choice(COMPANIES[:3] + COMPANIES[5:]),
            rng.randrange(12),
            rng.choice(event_types),
        )
        + (
            rng.choice(PATHS[:4]),
            _random_timestamp(rng),
            rng.choice(digests),
            ts_at(rng.randrange(10**5)),
        )
        for seq in rng.sample(range(10_000), 350)
    ]
    return _add_duplicates(rng, rows)


def change_events(rng):
    rows = [
        (rng.choice(COMPANIES), _random_timestamp(rng), ts_at(rng.randrange(10**5)))
        for _ in range(300)
    ]
    return _add_duplicates(rng, rows)


def _random_timestamp(rng):
    """Return a timestamp near one of two midnights. Values are often exactly 10 or 60 seconds apart."""
    offset_seconds = rng.choice([0, 0, 86_400]) + 10 * rng.randrange(-70, 70)
    return ts_at(offset_seconds + rng.choice([0, 0, 0, 1e-6]))


def refund_workbook(rng):
    return [
        (
            rng.choice(COMPANIES[:2]),
            rng.choice(DATES),
            rng.choice(["Venda", " Venda", "", None]),
        )
        + tuple(rng.choice(AMOUNTS[:7] + AMOUNTS[8:]) for _ in range(3))
        for _ in range(100)
    ]
