"""Convert HTML to well-formed XML, so that Spark's built-in XPath functions can query it.

Ad fields are selected by text node position, so the XML must match the DOM that a browser builds:
omitted end tags are inserted, entities are decoded, and comments and whitespace stay in place.
Spark tokenizes each page into tags and text. Tag balancing is the only step with no built-in function.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from html import escape, unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    split_part,
    when,
)
from pyspark.sql.types import StringType

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noembed",
    "noframes",
    "xmp",
)
_HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_CELL_TAGS = frozenset(("td", "th", "caption"))
_ROW_GROUP_TAGS = ("tbody", "thead", "tfoot")
_TABLE_CONTAINER_TAGS = frozenset(("table", "tr", *_ROW_GROUP_TAGS))
_SPECIAL_TEXT_PARENTS = _TABLE_CONTAINER_TAGS | {"head"}
_SCOPE_TAGS = _CELL_TAGS | {"body", "table", "object"}
# Required ancestors of each table part within its table. The first tag of a level is inserted if that level is missing.
_TABLE_PARTS = {
    **dict.fromkeys(("caption", "colgroup", *_ROW_GROUP_TAGS), ()),
    "col": (("colgroup",),),
    "tr": (_ROW_GROUP_TAGS,),
    **dict.fromkeys(("td", "th"), (_ROW_GROUP_TAGS, ("tr",))),
}
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | {"button", "select", *_TABLE_PARTS}
_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}
# The open siblings that a start tag implicitly closes, and the ancestors that limit the scope of an end tag.
_AUTO_CLOSED_SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
}
_END_TAG_SCOPE = {
    **dict.fromkeys(_STRUCTURAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(("table", *_TABLE_PARTS), ("table",)),
    "p": _SCOPE_TAGS | {"button"},
    "li": _SCOPE_TAGS | {"ul", "ol"},
}
# Java's XML parser rejects longer names and more attributes, and deeper nesting overflows its XPath engine's stack.
_JAVA_NAME_LENGTH = 1000
_JAVA_ATTRIBUTES = 10_000
_JAVA_DEPTH = 5000
# Conversion uses several times a page's size in memory, so a worker processes about this many characters at a time.
_CHUNK_LENGTH = 1 << 19

# `_MARKUP` matches tags, comments and whole raw-text elements. Its quantifiers are possessive to prevent
# backtracking on any input. A tag truncated at the end of the page is matched without its closing bracket.
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_RAW_ELEMENT = rf"(?=[stinx])({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_TAG_BODY}>[^<]*+(?:<(?!/\1[\s/>])[^<]*+)*+"
_MARKUP = rf"(?is)<(?:/\w++>|{_RAW_ELEMENT}|/?[a-z]{_TAG_BODY}>?|!--(?:-?>|.*?(?:--!?>|(?!.)))|[!?/][^>]*+>?)"
_PROLOGUE = re.compile(
    rf"(?ai)\ufeff?(?:\s|\0<!(?:doctype|--)[^\0]*\0)*+(?:\0<html(?=[\s>])([^\0]*)>\0\s*)?"
)
_TAG = re.compile(rf"(?as)<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY})(>?)(.*)")
_ATTRIBUTE = re.compile(
    r"""(?a)([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ENTITY = re.compile(r"&(?:#0*([0-9]+);?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+[;=]?))")
_INVALID_NAME_CHARS = re.compile(r"^[^a-z]|[^a-z0-9_.-]|^(?=xmlns)")
_CONTROL_CHARS = re.compile("[\x01-\x08\x0b-\x1f\x7f-\x9f\u2028\ufffe\uffff]")


class _XmlLimitError(Exception):
    """Raised when a page exceeds Java's XML processing limits."""


def well_formed(html: Column) -> Column:
    """Convert a page to one XML document, which is empty for null input or on failure (see `get_conversion_error`)."""
    # Browsers drop NUL, so it is safe to use as the delimiter between text and markup.
    cleaned = replace(make_valid_utf8(html), lit("\r\n"), lit("\n"))
    cleaned = replace(replace(cleaned, lit("\r"), lit("\n")), lit("\0"))
    return arrow_udf(_convert_batches, StringType())(
        regexp_replace(cleaned, _MARKUP, "\0$0\0")
    )


def get_conversion_error(document: Column) -> Column:
    """Return the reason `well_formed` failed, or null if it succeeded. Pages are never partially converted."""
    return when(document.startswith("<fault "), split_part(document, lit('"'), lit(2)))


def _convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each chunk of pages as soon as it is converted. The cache is per chunk because it also holds whole scripts."""
    for pages in batches:
        for chunk in _chunk_pages(pages):
            read_markup = lru_cache(4096)(_parse_markup)
            yield pa.array([_to_xml(page, read_markup) for page in chunk], pages.type)


def _chunk_pages(pages):
    """Yield pages in order as lists of strings. A chunk ends once it reaches `_CHUNK_LENGTH`; pages are never split."""
    chunk, length = [], 0
    for page in pages:
        chunk.append(page.as_py() or "")
        length += len(chunk[-1])
        if length >= _CHUNK_LENGTH:
            yield chunk
            chunk, length = [], 0
    if chunk:
        yield chunk


def _to_xml(marked, read_markup):
    prologue = _PROLOGUE.match(marked)
    try:
        xml = _TagBalancer(
            _serialize_attributes(prologue[1] or ""), _pieces(marked[prologue.end() :])
        ).write(read_markup)
    except _XmlLimitError as error:
        return f'<fault reason="{error}"/>'
    # Preserve control characters as XML 1.1 numeric character references; U+FFFE and U+FFFF become U+FFFD.
    xml, n_controls = _CONTROL_CHARS.subn(
        lambda match: f"&#{min(ord(match[0]), 0xFFFD)};", xml
    )
    return '<?xml version="1.1"?>' + xml if n_controls else xml


def _pieces(marked):
    """Split NUL-delimited HTML into (markup, following text) pairs, in reverse order."""
    parts = marked.split("\0")
    return list(
        zip(
            ["</>", *parts[1::2]],
            escape(_decode_entities("\0".join(parts[::2])), quote=False).split("\0"),
        )
    )[::-1]


def _decode_entities(text, in_attribute=False):
    """Decode HTML entities. In attributes, query strings such as ``?a=1&copy=2`` are left unchanged."""

    def decode_entity(match):
        entity = match[0]
        decimal = match[1]
        name = match[2]
        if name in html5 or (name and in_attribute):
            return html5.get(name, entity)
        return (
            "\ufffd"
            if decimal and len(decimal) > 7
            else unescape(f"&#{decimal};" if decimal else entity)
        )

    return _ENTITY.sub(decode_entity, text)


def _to_xml_name(name):
    name = _INVALID_NAME_CHARS.sub("_", name.lower())
    return (
        name
        if len(name) <= _JAVA_NAME_LENGTH
        else f"_{sha256(name.encode()).hexdigest()}"
    )


def _serialize_attributes(tag_body):
    attributes = {}
    for key, *value in _ATTRIBUTE.findall(tag_body):
        attributes.setdefault(
            _to_xml_name(key),
            escape(_decode_entities("".join(value), in_attribute=True)),
        )
    # A missing quote can turn inline data into many valueless attributes, so collapse them into a single attribute.
    if len(attributes) > _JAVA_ATTRIBUTES:
        attributes = {key: value for key, value in attributes.items() if value} | {
            "_names": " ".join(attributes)
        }
    if len(attributes) > _JAVA_ATTRIBUTES:
        raise _XmlLimitError("too_many_attributes")
    return (
        "".join(f' {key}="{text}"' for key, text in attributes.items())
        .replace("\n", "&#10;")
        .replace("\t", "&#9;")
    )


def _parse_markup(markup):
    """Parse a tag, comment or raw-text element into (`_TagBalancer` handler, element name, XML)."""
    if not (tag := _TAG.match(markup)):
        return (
            _TagBalancer.leaf,
            None,
            "" if markup.lower().startswith(("</>", "<!doctype")) else "<!---->",
        )
    is_end, name, body, is_complete, content = tag.groups()
    if (
        not is_complete
        or (name := _to_xml_name(name)) in ("html", "head")
        or (is_end and name in ("body", *_RAW_TEXT_TAGS))
    ):
        return _TagBalancer.leaf, None, ""
    if is_end:
        return (
            (_TagBalancer.self_closed, name, "<br>")
            if name == "br"
            else (_TagBalancer.end, name, f"</{name}>")
        )
    xml = f"<{name}{_serialize_attributes(body)}>"
    if name in _RAW_TEXT_TAGS:
        return (
            partial(_TagBalancer.raw, content=content, has_slash=body.endswith("/")),
            name,
            xml,
        )
    start_handler = (
        _TagBalancer.self_closed
        if name in _VOID_TAGS or body.endswith("/")
        else _TagBalancer.start
    )
    return _TagBalancer.template if name == "template" else start_handler, name, xml


class _TagBalancer:
    """Balances a stream of HTML tags while serializing them as XML."""

    def __init__(self, attributes, tokens):
        # The stack of open elements, and the output index of each start tag.
        self.names = ["html", "head"]
        self.starts = [0, 1]
        self.out = [f"<html{attributes}>", "<head>"]
        # Formatting elements implicitly closed at the end of a block, to be reopened in the next one.
        self.carried = []
        self.pieces = tokens

    def write(self, read_markup):
        while self.pieces:
            markup, self.text = self.pieces.pop()
            handler, name, xml = read_markup(markup)
            handler(self, name, xml)
            if self.text:
                self._write_text(self.text)
        self._pop_to(0)
        return "".join(self.out)

    def leaf(self, name, xml):
        if name and name not in _HEAD_CONTENT_TAGS:
            self._enter_body()
        self.out.append(xml)

    def raw(self, name, xml, content, has_slash):
        if has_slash and ("svg" in self.names or "math" in self.names):
            # The element is self-closing. Expand later ones with the same name too, so the rest is re-tokenized only once.
            rest = re.sub(rf"(?i)(<{name}(?:\s[^<>]*)?)/>", rf"\1></{name}>", content)
            content = ""
            self.pieces += _pieces(re.sub(_MARKUP, "\0\\g<0>\0", rest, flags=re.ASCII))
        text = _decode_entities(content) if name in ("title", "textarea") else content
        self.leaf(name, f"{xml}{escape(text, quote=False)}</{name}>")

    def template(self, name, xml):
        """Write an empty template element and skip its content, which is not part of the DOM."""
        self.out.append(f"{xml}</{name}>")
        n_open = 1
        while n_open:
            markup, self.text = self.pieces.pop() if self.pieces else (f"</{name}>", "")
            if (tag := _TAG.match(markup)) and tag[2].lower() == name:
                n_open += -1 if tag[1] else 1

    def start(self, name, xml):
        names = self.names
        if names[1] == "head" and name not in _HEAD_CONTENT_TAGS:
            self._enter_body(xml if name == "body" else "<body>")
        if name == "body" or (name in _TABLE_PARTS and "table" not in names):
            return
        if name in _AUTO_CLOSED_SIBLINGS:
            self._close(_AUTO_CLOSED_SIBLINGS[name], _ITEM_SCOPE_TAGS)
        if name in _BLOCK_TAGS:
            if "p" in names:
                self._close(("p",), _END_TAG_SCOPE["p"])
            if names[-1] in _HEADING_TAGS and name in _HEADING_TAGS:
                self._pop_to(len(names) - 1)
            if name == "pre":
                self.text = self.text.removeprefix("\n")
        elif name in _TABLE_PARTS:
            self._reach_table_level(_TABLE_PARTS[name])
        elif name not in _HEAD_CONTENT_TAGS:
            if name == "a" and (self.carried or "a" in names):
                self._end_formatting("a")
            self._reopen()
        self._push(name, xml)

    def self_closed(self, name, xml):
        """Handle a void or self-closing tag. A trailing slash only closes an element in SVG and MathML."""
        self.start(name, xml)
        if self.names[-1] == name and (
            name in _VOID_TAGS or "svg" in self.names or "math" in self.names
        ):
            self._pop_to(len(self.names) - 1)

    def end(self, name, xml):
        if (names := self.names)[-1] == name:
            names.pop()
            start = self.starts.pop()
            self.out.append(xml)
            if (
                names
                and names[-1] in _TABLE_CONTAINER_TAGS
                and name not in _TABLE_PARTS
            ):
                self._put_before_table("".join(self.out[start:]))
                del self.out[start:]
        elif name in _FORMATTING_TAGS:
            self._end_formatting(name)
        elif not self._close(
            _HEADING_TAGS if name in _HEADING_TAGS else (name,),
            _END_TAG_SCOPE.get(name, _STRUCTURAL_TAGS),
        ):
            if name == "p":
                self.leaf("p", "<p></p>")

    def _write_text(self, text):
        if self.names[-1] not in _SPECIAL_TEXT_PARENTS or text.strip(" \t\n\f"):
            if self.names[-1] == "head":
                self._enter_body()
            self._reopen()
            if self.names[-1] in _TABLE_CONTAINER_TAGS:
                return self._put_before_table(text)
        self.out.append(text)

    def _push(self, name, xml):
        if len(self.names) > _JAVA_DEPTH:
            raise _XmlLimitError("nested_too_deeply")
        self.names.append(name)
        self.starts.append(len(self.out))
        self.out.append(xml)

    def _pop_to(self, depth):
        for name in reversed(self.names[depth:]):
            self.end(name, f"</{name}>")

    def _find(self, target_tags, scope):
        """Return the depth of the innermost open element in ``target_tags``, or 0 if there is none within ``scope``."""
        for depth in range(len(self.names) - 1, 1, -1):
            if self.names[depth] in target_tags:
                return depth
            if self.names[depth] in scope:
                break
        return 0

    def _close(self, target_tags, scope):
        if depth := self._find(target_tags, scope):
            if _CELL_TAGS.isdisjoint(self.names[depth:]):
                descendants = zip(self.names[depth + 1 :], self.starts[depth + 1 :])
                self.carried[:0] = [
                    (name, self.out[start])
                    for name, start in descendants
                    if name in _FORMATTING_TAGS
                ]
            self._pop_to(depth)
        return depth

    def _enter_body(self, xml="<body>"):
        if self.names[1] == "head":
            self._pop_to(1)
            self._push("body", xml)

    def _put_before_table(self, xml):
        """Insert table content that is outside any cell before the table (HTML foster parenting)."""
        start = self.starts[self._find(("table",), ())]
        prefix, bracket, tag = self.out[start].rpartition("<")
        self.out[start] = prefix + xml + bracket + tag

    def _reach_table_level(self, levels):
        depth = self._find(("table",), ()) + 1
        for allowed in levels:
            if depth == len(self.names) or self.names[depth] not in allowed:
                self._pop_to(depth)
                self._push(allowed[0], f"<{allowed[0]}>")
            depth += 1
        self._pop_to(depth)

    def _reopen(self):
        """Reopen pending formatting elements, keeping at most three identical ones as browsers do."""
        while self.carried:
            if self.carried.count(element := self.carried.pop(0)) < 3:
                self._push(*element)

    def _end_formatting(self, name):
        """Close a formatting element. Blocks opened inside it stay open and get their own copy of it."""
        for element in reversed(self.carried):
            if element[0] == name:
                return self.carried.remove(element)
        names = self.names
        starts = self.starts
        out = self.out
        depth = self._find((name,), _SCOPE_TAGS)
        while depth and not _STRUCTURAL_TAGS.isdisjoint(names[depth:]):
            child_start = starts[depth + 1]
            out[child_start : child_start + 1] = (
                f"</{name}>",
                out[child_start],
                out[starts[depth]],
            )
            names[depth : depth + 2] = names[depth + 1], name
            starts[depth:] = child_start + 1, *(
                start + 2 for start in starts[depth + 1 :]
            )
            depth += 1
        self._close((name,), _SCOPE_TAGS)
