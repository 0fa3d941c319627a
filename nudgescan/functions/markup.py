"""Response body decoding and HTML text extraction.

Spark supports neither legacy web charsets nor HTML character references, so this step runs in
Python on size-limited Arrow batches. Duplicate bodies within a batch are processed only once.
"""

import codecs
import html
import html.entities
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nudgescan.batches import bounded_parts
from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
_FALLBACK_ENCODING = "windows-1252"
_CHARSET_PRESCAN_BYTES = 2048
# Matches a meta charset tag, or a comment so that declarations inside it are skipped.
_META_CHARSET = re.compile(
    rb"""<!--(?:-?>|.*?(?:--!?>|\Z))|<meta[\s/][^>]*?charset\s*=\s*["']?\s*([\w.:+-]+)""",
    re.DOTALL | re.IGNORECASE,
)
# Python text codecs that are not character sets.
_NON_CHARSET_CODECS = (
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
)

# Quotes are significant only around a value, where they may enclose ">". Unterminated markup
# extends to the end of the page, which keeps matching linear-time.
_ATTRIBUTE_VALUE = r"""\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
# The rest of a tag after its name.
TAG_REST = rf"[^>=]*+(?:={_ATTRIBUTE_VALUE}[^>=]*+)*+>?+"
# The rest of a self-closing tag. A trailing slash in an unquoted value is part of the value.
SELF_CLOSING_REST = rf"(?:[^>=/]++|={_ATTRIBUTE_VALUE}|/(?!>))*+/>"
# A comment, a declaration or a stray end tag, after its "<".
NON_ELEMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))|[/!?][^>]*+>?"
MARKUP_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE

_SCRIPT_OR_STYLE = rf"""(script|style)(?=[\s/>])
    (?: {SELF_CLOSING_REST} | {TAG_REST} .*? (?: </\1(?=[\s/>]) [^>]*+>? | \Z))"""
_TEMPLATE_TAG = rf"(/?)template(?=[\s/>]) (?!{SELF_CLOSING_REST}) {TAG_REST}"
_MARKUP = re.compile(
    rf"""<(?: {_SCRIPT_OR_STYLE} | {_TEMPLATE_TAG} | /?[a-z] {TAG_REST} | {NON_ELEMENT} )
    (?: \s*+ <(?!script|style|/?template) /?[a-z] {TAG_REST} )*+  # plain tags right behind it
    """,
    MARKUP_FLAGS,
)
_LINK_MARKUP = re.compile(
    rf"""<(?: {_SCRIPT_OR_STYLE} | {_TEMPLATE_TAG} | a(?=[\s/]) ({TAG_REST}) | /?[a-z] {TAG_REST}
    | {NON_ELEMENT} )""",
    MARKUP_FLAGS,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?""", re.ASCII
)
_CHARACTER_REFERENCE = re.compile(
    r"&(?:#(?:0*([0-9]+)|[xX]0*([0-9a-fA-F]+))|[0-9a-zA-Z]{2,32});?"
)


def decode_body(content: Column) -> Column:
    """Decode a response body into ``struct<encoding, html>``; return null for null input.

    Uses the first encoding that decodes without errors: the one indicated by the byte-order mark,
    the meta tag charset, then UTF-8. Falls back to Windows-1252.
    """
    result_type = pa.struct([("encoding", pa.string()), ("html", pa.string())])
    return _apply_arrow_udf(_decode, content, result_type)


def body_passages(content: Column) -> Column:
    """Extract the stripped, non-empty text segments between a body's tags, in document order."""
    return _apply_arrow_udf(_body_passages, content, pa.list_(pa.string()))


def body_text(content: Column) -> Column:
    """Extract the passages from a response body and join them with single spaces."""
    return _apply_arrow_udf(_body_text, content, pa.string())


def html_text(page: Column) -> Column:
    """Extract the passages from decoded HTML and join them with single spaces."""
    return _apply_arrow_udf(_html_text, page, pa.string())


def decode_references(text: str) -> str:
    """Unescape the HTML character references in ``text``."""
    return (
        _CHARACTER_REFERENCE.sub(_decode_character_reference, text)
        if "&" in text
        else text
    )


def parse_tag_attributes(tag_rest: str) -> dict[str, str]:
    """Map lowercased attribute names to raw values, keeping the first of any duplicates."""
    attributes = reversed(_ATTRIBUTE.findall(tag_rest))
    return {name.lower(): "".join(value) for name, *value in attributes}


def extract_hrefs(body: bytes) -> Iterator[str]:
    """Yield each link's ``href``, skipping comments, scripts, styles and templates."""
    template_depth = 0
    for tag in _LINK_MARKUP.finditer(_decode(body)[1]):
        _, template_tag, link = tag.groups()
        if template_tag is not None:
            template_depth = (
                max(template_depth - 1, 0) if template_tag else template_depth + 1
            )
        elif (
            link
            and not template_depth
            and (href := parse_tag_attributes(link).get("href")) is not None
        ):
            yield _CHARACTER_REFERENCE.sub(_decode_attribute_reference, href)


def _apply_arrow_udf(
    func: Callable, column: Column, result_type: pa.DataType
) -> Column:
    def process_slice(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, result_type).take(encoded.indices)

    def read_markup(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], result_type), *map(process_slice, bounded_parts(values))]
        )

    return F.arrow_udf(read_markup, from_arrow_type(result_type))(column)


def _body_passages(body: bytes) -> list[str]:
    return _extract_passages(_decode(body)[1])


def _body_text(body: bytes) -> str:
    return " ".join(_body_passages(body))


def _html_text(page: str) -> str:
    return " ".join(_extract_passages(page))


def _decode(body: bytes) -> tuple[str, str]:
    bom_encoding = None
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            bom_encoding, body = encoding, body[len(bom) :]
            break
    for encoding in filter(
        None, (bom_encoding, next(_declared_charsets(body), None), "utf-8")
    ):
        try:
            page = body.decode(encoding)
            page.encode()  # UTF-7 allows lone surrogates, which are invalid in Spark strings.
        except UnicodeError:
            continue
        return encoding, page
    return _FALLBACK_ENCODING, body.decode(_FALLBACK_ENCODING, "replace")


def _declared_charsets(body: bytes) -> Iterator[str]:
    # Scan one extra byte to detect a charset name truncated by the prescan limit.
    for declaration in _META_CHARSET.finditer(body, 0, _CHARSET_PRESCAN_BYTES + 1):
        if not declaration[1] or declaration.end() > _CHARSET_PRESCAN_BYTES:
            continue
        name = declaration[1].decode().lower()
        try:
            if codecs.lookup(name).name not in _NON_CHARSET_CODECS and " ".encode(name):
                yield name
        except LookupError:
            continue


def _extract_passages(page: str) -> list[str]:
    # Each match adds two capture groups; the second is "" for <template> and "/" for </template>.
    parts = _MARKUP.split(page)
    passages = []
    template_depth = 0
    for template_tag, segment in zip([None, *parts[2::3]], parts[::3], strict=True):
        if template_tag is not None:
            template_depth = (
                max(template_depth - 1, 0) if template_tag else template_depth + 1
            )
        if (
            segment
            and not template_depth
            and (passage := decode_references(segment).strip())
        ):
            passages.append(passage)
    return passages


def _decode_attribute_reference(match: re.Match) -> str:
    """Decode a reference in an attribute, preserving query text such as "&copy=1" and "&notes"."""
    name = match[0][1:]
    is_query_key = not name.endswith(";") and match.string.startswith("=", match.end())
    is_reference = (
        name.startswith("#") or name in html.entities.html5 and not is_query_key
    )
    return _decode_character_reference(match) if is_reference else match[0]


def _decode_character_reference(match: re.Match) -> str:
    digits = match[1] or match[2]
    if not digits:
        return html.unescape(match[0])
    if len(digits) > 7:
        return "\N{REPLACEMENT CHARACTER}"
    code_point = int(digits, 10 if match[1] else 16)
    # HTML5 keeps the control characters that html.unescape drops.
    return html.unescape(f"&#{code_point};") or chr(code_point)
