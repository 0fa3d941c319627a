"""Builders for a small dataset of edge-case rows.

All data is synthetic, including the deliberately malformed lines, bytes and markup.
"""

import codecs
import string
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Start late on a Sunday so the data crosses hour, day and week boundaries after 30 minutes.
START = datetime(2025, 3, 9, 23, 30, tzinfo=UTC)
HEADER = "page_id\ttext\tlabel\tcategory"
URGENT_HTML = b"<p>Hurry, only 2 left</p><p>Buy now</p>"
NEUTRAL_HTML = b"<p>Our shipping policy</p>"

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "text": pa.string(),
    "bytes": pa.binary(),
    "real": pa.float64(),
    "flag": pa.bool_(),
    "time": pa.timestamp("us", "UTC"),
}
_TABLE_SCHEMAS = {
    "page_requests": "request_id:long url:text requested_at:time stored_at:time",
    "page_responses": "response_id:long url:text host:text status:int redirect_url:text "
    "content_type:text content:bytes transport_error:text fetched_at:time stored_at:time",
    "labeled_texts": "text_id:long page_id:long text:text label:text category:text",
    "corpus_lines": "line_id:long file_name:text line_no:int raw_line:text",
    "keyword_lists": "entry_id:long list_name:text term:text",
    "detector_features": "feature:text feature_no:int kind:text idf:real weight:real",
    "detector_nodes": "node_id:long tree_no:int node_no:int is_leaf:flag feature:text "
    "threshold:real flagged_share:real",
    "subword_pieces": "token_id:long piece:text negative_weight:real positive_weight:real",
    "web_endpoints": "endpoint_id:long url:text host:text status:int redirect_url:text "
    "content:bytes delay_ms:int resets:int sets_cookie:flag consent_url:text",
    "pages": "page_id:long url:text html:text",
    "documents": "doc_id:long text:text",
}

TEXTS = [
    "Hurry! Only 3 left in stock",
    "Hurry! Only 3 left in stock",
    "NOW or never, now!",
    "I know it is commonly operating",
    "Trending: fake reviews",
    "last\nchance, last  chance, last-chance, blast chances",
    "last chance",
    "Our shipping policy",
    "shipping " * 600,
    "hurry " * 3000,
    "Été à Paris, İSTANBUL stoc\N{KELVIN SIGN}",
    "a\u00a0b\u200bc\x1fd\x85e\x0bf don't",
    "Синяя Лампа 青木灯 🔥🔥 only",
    "x" * 101 + " " + "x" * 100,
    "   ",
    "",
    None,
]
LABELS = [
    "1",
    "0",
    "1.9",
    " 1\t",
    "+0",
    "2",
    "-1",
    "1.",
    "007",
    "-0.5",
    "2147483647",
    "-2147483648",
    "1\n",
    None,
    "",
    "yes",
    "NaN",
    "1,0",
    "1e0",
    ".5",
    "2147483648",
    "\u0661",
    "\u00a01",
]
CATEGORIES = ["urgency", " Urgency ", "NONE", "none\t", "", " ", None]

TSV_FILES = {
    "plain.tsv": [
        HEADER,
        "1\tOnly 2 left\t1\tscarcity",
        "1\tOnly 2 left\t1\tscarcity",
        "2\tShipping policy, no fake reviews\t0",
        "3\t   \t0\t\textra\tfields",
        "4\t\t0\tnone",
        "5\tNo label",
        "6\tBad label\tyes\tnone",
        "7\tThird class\t2.5\t none ",
    ],
    "broken lines + more%20=é.tsv": [
        HEADER,
        "",
        " \t\x1f ",
        HEADER,
        '#N/A\t"tab\tinside and \\"quotes\\""\t1\turgency',
        '+8\t"open quote\t1\turgency',
        'its second half"\t1\turgency',
        ' 9\ta "quote" inside\t0\t""',
        "99999999999999999999\tback\\slash\t0",
        "1.0",
    ],
    "_header_only.tsv": [HEADER],
    "007": [HEADER, "-1\tpolicy\t-1"],
}

RESPONSE_BODIES = [
    URGENT_HTML,
    NEUTRAL_HTML,
    b"",
    None,
    b"<script>hurry only left</script> \r\n",
    b"plain text, hurry: 1<2 & 3 > 2",
    bytes(range(128, 256)),
    codecs.BOM_UTF8 + "<p>Caf\xe9, only 1 left</p>".encode(),
    codecs.BOM_UTF8 + b"<p>Caf\xe9</p>",
    codecs.BOM_UTF16_LE + "<p>HURRY 🔥</p>".encode("utf-16le"),
    codecs.BOM_UTF16_BE + "<p>🔥 hurry İ now</p>".encode("utf-16be"),
    codecs.BOM_UTF16_LE + b"odd",
    "<meta charset='Windows-1251'><p>Синяя ЛАМПА</p>".encode("cp1251"),
    b"<META CHARSET=ISO-8859-1><p>\x80 caf\xe9\x85</p>",
    b'<meta http-equiv="Content-Type" content="text/html; charset=windows-1252">\x81\x80',
    '<meta charset="x-unknown"><p>Caf\xe9</p>'.encode(),
    b'<meta charset="utf-8"><p>Caf\xe9 50% off</p>',
    b"<!DOCTYPE html><title>T</title><style>p{}</style><!-- <b>hurry</b> --><p>hur<b>ry</b>",
    b'<a title="only > left">last</a><i>chance</i><template><p>hurry</p></template>now now',
    b"<p>a &amp; b&nbsp;</p><p>&#8364;5 &copy 2025 &am</p><p>Hurry now</p><p>Hurry now</p>",
    b"<p>" + b"shipping " * 600 + b"</p>",
    b"<p>!!! ???</p>",
]


def make_response(
    response_id: int, url: str, content=None, status=200, hours=0.0, **overrides
) -> dict:
    """Build a response log row fetched ``hours`` after ``START``."""
    fetched_at = START + timedelta(hours=hours)
    return {
        "response_id": response_id,
        "url": url,
        "host": url.split("/")[2],
        "status": status,
        "content": content,
        "fetched_at": fetched_at,
        "stored_at": fetched_at + timedelta(hours=response_id * 37 % 400),
        **overrides,
    }


def make_edge_case_responses() -> list[dict]:
    responses = [
        (f"http://site{i % 3}.test/{i}", {"content": body, "hours": i / 4})
        for i, body in enumerate(RESPONSE_BODIES)
    ]
    history = [
        (URGENT_HTML, 200, 0),
        (NEUTRAL_HTML, 200, 1),
        (URGENT_HTML, 200, 1),
        (NEUTRAL_HTML, 500, 2),
        (URGENT_HTML, 200, 168),
    ]
    responses += [
        ("http://shop.test/", {"content": body, "status": status, "hours": hours})
        for body, status, hours in history
    ]
    responses += [
        ("http://shop.test/a", {"content": URGENT_HTML, "hours": 5}),
        ("http://shop.test/a", {"content": URGENT_HTML, "status": 404, "hours": 6}),
        ("http://shop.test/b", {"content": URGENT_HTML, "hours": 5}),
        ("http://shop.test/c", {"content": URGENT_HTML, "hours": 9}),
        ("http://shop.test/c", {"content": URGENT_HTML, "hours": 3}),
        (
            "http://shop.test/c",
            {"content": URGENT_HTML, "hours": 4, "host": "mirror.test"},
        ),
        *(
            (f"http://shop.test/tie{i}", {"content": URGENT_HTML, "hours": 7})
            for i in range(6)
        ),
        ("http://brief.test/", {"content": URGENT_HTML}),
        ("http://brief.test/", {"content": URGENT_HTML, "hours": 167.999}),
        (
            "HTTP://LOUD.TEST/",
            {"content": NEUTRAL_HTML, "redirect_url": "http://shop.test/"},
        ),
        ("ftp://files.test/", {"content": URGENT_HTML}),
        (
            "http://down.test/1",
            {"status": None, "transport_error": "timeout", "content": NEUTRAL_HTML},
        ),
        ("http://down.test/2", {"status": None}),
        (
            "http://down.test/3",
            {"status": 206, "content": URGENT_HTML, "transport_error": "reset"},
        ),
        ("http://go.test/nowhere", {"status": 302, "content": b"Moved"}),
    ]
    redirects = {
        "self": "http://go.test/self",
        "ping": "http://go.test/pong",
        "pong": "http://go.test/ping",
        "dead": "http://go.test/unknown",
        "down": "http://down.test/1",
        "files": "ftp://files.test/",
        "live1": "http://shop.test/",
        "lost1": "http://go.test/unknown",
    }
    for chain in ("live", "lost"):
        redirects |= {
            f"{chain}{n}": f"http://go.test/{chain}{n - 1}" for n in range(2, 39)
        }
    responses += [
        (
            f"http://go.test/{name}",
            {"status": (301, 302, 303, 307, 308)[n % 5], "redirect_url": target},
        )
        for n, (name, target) in enumerate(redirects.items())
    ]
    rows = [
        make_response(i, url, **fields) for i, (url, fields) in enumerate(responses, 1)
    ]
    return rows + rows[::3] + [rows[0]] * 60


def make_edge_case_endpoints() -> list[dict]:
    links_html = (
        b"<p>Hurry, only 2 left<A title='>' HREF=dir/../deep/1#top>a</A><a href=/a><a href=''>"
        b'<a href="?x=1&amp;y=2"><a href="//sub.shop.test/"><a href="ftp://shop.test/">'
        b"<!-- <a href=/hidden> --><template><a href=/hidden></template><area href=/hidden><a>"
        b"<script>'<a href=/hidden>'</script><a href=https://shop.test/unknown>"
    )

    def make_redirect(url: str, **fields) -> dict:
        return {"status": 302, "redirect_url": f"http://{url}", **fields}

    endpoints = {
        "shop.test/": {"content": links_html, "delay_ms": 10_000, "resets": 2},
        "shop.test/deep/1": {"content": b"<a href=2>shipping</a><a href=/>"},
        "shop.test/deep/2": make_redirect("brief.test/moved/"),
        "brief.test/moved/": {
            "content": b"<a href=./3><a href=http://shop.test/hidden>"
        },
        "brief.test/moved/3": {"status": 404, "content": b"<a href=/hidden>"},
        "shop.test/a": {
            "content": URGENT_HTML,
            "consent_url": "http://shop.test/agree",
        },
        "shop.test/agree": make_redirect("shop.test/a", sets_cookie=True),
        "shop.test/b": {
            "content": URGENT_HTML,
            "consent_url": "http://consent.shop.test/",
        },
        "consent.shop.test/": make_redirect("shop.test/b", sets_cookie=True),
        "shop.test/c": {
            "content": URGENT_HTML,
            "consent_url": "http://brief.test/",
            "sets_cookie": True,
        },
        "brief.test/": {"content": NEUTRAL_HTML},
        "down.test/1": {"content": NEUTRAL_HTML, "delay_ms": 10_001},
        "down.test/2": make_redirect("shop.test/", resets=3),
        "down.test/3": {"content": b" " * 2**20 + b"x"},
        "go.test/nowhere": {"status": 302},
        "go.test/dead": make_redirect("go.test/unknown"),
        "go.test/live1": make_redirect("brief.test/"),
        **{
            f"go.test/live{n}": make_redirect(f"go.test/live{n - 1}")
            for n in range(2, 34)
        },
    }
    defaults = {"status": 200, "delay_ms": 0, "resets": 0, "sets_cookie": False}
    return [
        {"endpoint_id": i, "url": f"http://{url}", "host": url.split("/")[0]}
        | defaults
        | fields
        for i, (url, fields) in enumerate(endpoints.items())
    ]


def make_edge_case_requests() -> list[dict]:
    urls = sorted({row["url"] for row in make_edge_case_responses()})
    urls += [
        None,
        "",
        " http://shop.test/",
        "http://shop.test/ ",
        "shop.test",
        "http://loud.test/",
    ]
    urls += ["http://shop.test/"] * 50
    requests = [(url, START + timedelta(hours=i % 30)) for i, url in enumerate(urls)]
    requests.append((None, START - timedelta(days=9)))
    rows = [
        {
            "request_id": i,
            "url": url,
            "requested_at": timestamp,
            "stored_at": max(timestamp, START),
        }
        for i, (url, timestamp) in enumerate(requests)
    ]
    return rows + rows[::4]


def write_table(path: Path, table_name: str, rows: Iterable[dict | tuple]) -> None:
    """Write dict or tuple rows to a Parquet file using the named table's schema."""
    columns = [column.split(":") for column in _TABLE_SCHEMAS[table_name].split()]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(output_dir: Path) -> None:
    for name, rows in {**_make_data_tables(), **_make_model_tables()}.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def write_empty_tables(output_dir: Path) -> None:
    """Write empty data tables alongside the populated model tables."""
    for name, rows in {
        **dict.fromkeys(_make_data_tables(), ()),
        **_make_model_tables(),
    }.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def _make_data_tables() -> dict[str, list]:
    annotations = [(text, label) for text in TEXTS for label in ("0", "1")]
    annotations += [(TEXTS[i % 8], label) for i, label in enumerate(LABELS)]
    lines = [
        (name, line_no, line)
        for name, content in TSV_FILES.items()
        for line_no, line in enumerate(content, 1)
    ]
    terms = [
        "HURRY",
        "hurry",
        "urr",
        "",
        None,
        " now",
        "% off",
        "[a-z]+",
        "лампа",
        "CAFÉ",
        "🔥",
    ]
    entries = [("mixed", term) for term in terms] + [
        ("Mixed", "hurry"),
        ("unused", None),
    ]
    return {
        "page_requests": make_edge_case_requests(),
        "page_responses": make_edge_case_responses(),
        "web_endpoints": make_edge_case_endpoints(),
        "labeled_texts": [
            (i, i % 5 or None, text, label, CATEGORIES[i % len(CATEGORIES)])
            for i, (text, label) in enumerate(annotations)
        ],
        "corpus_lines": [(i, *line) for i, line in enumerate(reversed(lines))],
        "keyword_lists": [(i, *entry) for i, entry in enumerate(entries)],
        "pages": [
            (i, "http://same.test/" if i else None, body and body.decode("latin-1"))
            for i, body in enumerate([URGENT_HTML, *RESPONSE_BODIES])
        ],
        "documents": list(enumerate(TEXTS)),
    }


def _make_model_tables() -> dict[str, list]:
    """Build model tables with unsorted rows and non-contiguous IDs."""
    features = [
        ("only", 7, "term", 2.0, 0.5),
        ("caps_ratio", 0, "scalar", 1.0, 0.5),
        ("left", 3, "term", 1.0, 1.0),
        ("(intercept)", 1, "intercept", 1.0, -1.0),
        ("hurry", 9, "term", 1.5, 1.0),
        ("shipping", 20, "term", 2.0, -1.0),
        ("buy", 21, "term", 1.0, 0.0),
        ("text_length", 2, "scalar", 1.0, -0.0078125),
        ("urgency_score", 4, "scalar", 1.0, 0.5),
        ("social_proof_score", 5, "scalar", 1.0, 0.25),
        ("scarcity_score", 6, "scalar", 1.0, 0.25),
    ]
    nodes = [
        (4, 1, True, "", 0.0, 0.5),
        (9, 3, True, "", 0.0, 1.0),
        (9, 2, True, "", 0.0, 0.25),
        (9, 1, False, "scarcity_score", 1.0, 0.5),
        (2, 1, False, "hurry", 1.5, 0.5),
        (2, 2, False, "caps_ratio", 0.0625, 0.5),
        (2, 3, True, "", 0.0, 1.0),
        (2, 4, True, "", 0.0, 0.0),
        (2, 5, True, "", 0.0, 0.75),
    ]
    letters = string.ascii_lowercase.replace("q", "")
    pieces = [
        "hurry",
        "ship",
        "##ping",
        "[SEP]",
        "[UNK]",
        "[PAD]",
        "[CLS]",
        "!",
        ",",
        "木",
    ]
    pieces += [*letters, *(f"##{letter}" for letter in letters)]
    return {
        "detector_features": features,
        "detector_nodes": [(i, *node) for i, node in enumerate(nodes)],
        "subword_pieces": [
            (2**40 - 3 * i, piece, i % 7 / 8, i % 4 / 4)
            for i, piece in enumerate(pieces)
        ],
    }
