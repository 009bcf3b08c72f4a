"""Finds passwords, access keys and private keys in texts.

Plain patterns report what looks like a secret by its neighbourhood or prefix. Encoded secrets look like any
other run of letters and digits, so those are decoded first and reported only if their structure holds: a
private key whose nested lengths fill each other exactly, or a signed token whose header and claims are JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.workers import ship_package

KINDS = ("assign", "access", "hex", "key", "jwt")
#: Those that patterns find alone; the others are decoded.
PLAIN_KINDS = KINDS[:3]

LEAST_ASSIGNED = 6
LEAST_ACCESS = 20
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")

#: Base64 of a text that begins with the tag of a sequence, with the name of an OpenSSH key, or with a key's armour.
ENCODED_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNzaC1rZXkt|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{22,}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/]+)*={0,2}")
#: A letter of base64, or the line break before it as JSON writes it.
LETTER = re.compile(r"\\[rn]|([A-Za-z0-9+/])")
HEX_KEY = re.compile("(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){23,}(?![0-9A-Fa-f])")
SIGNED_TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]+)\.(e[wy][\w-]+)\.([\w-]*)", re.ASCII)
#: What a text with any of these has, for a first look that reads each character once.
SUSPECT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[A-Za-z0-9+/]{24}|e[wy][\w-]+\.e[wy]"""

INTEGER, OCTETS, OBJECT, SEQUENCE, FIRST_OPTION, SECOND_OPTION = 0x02, 0x04, 0x06, 0x30, 0xA0, 0xA1


def elements(data: bytes, begin: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag, begin and end of the elements that fill ``data[begin:end]`` exactly, by the distinguished encoding rules; else None."""
    found = []
    while begin < end:
        if begin + 2 > end:
            return None
        tag, length, begin = data[begin], data[begin + 1], begin + 2
        if length >= 0x80:
            size = length & 0x7F
            length = int.from_bytes(data[begin: begin + size])
            if not 1 <= size <= 4 or length < 0x80 or length >> 8 * (size - 1) == 0:
                return None
            begin += size
        if begin + length > end:
            return None
        found.append((tag, begin, begin + length))
        begin += length
    return found


def whole_size(data: bytes) -> int:
    """How long the element that ``data`` begins with says it is, its tag and length included."""
    if len(data) > 1 and data[1] < 0x80:
        return 2 + data[1]
    size = data[1] & 0x7F if len(data) > 1 else 0
    return 2 + size + int.from_bytes(data[2: 2 + size])


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one private key: RSA, DSA or elliptic-curve, or any kind in the common envelope."""
    outer = elements(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = elements(data, *outer[0][1:])
    if not parts or parts[0][0] != INTEGER or data[parts[0][1]: parts[0][2]] not in (b"\x00", b"\x01"):
        return False
    tags = [tag for tag, _, _ in parts]
    if set(tags) == {INTEGER}:
        return len(tags) in (6, 9)
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and set(tags[3:]) <= {FIRST_OPTION, SECOND_OPTION, SECOND_OPTION & ~0x20}:
        kind = elements(data, *parts[1][1:])
        return bool(kind) and kind[0][0] == OBJECT
    if tags[:2] == [INTEGER, OCTETS] and set(tags[2:]) <= {FIRST_OPTION, SECOND_OPTION}:
        return parts[1][2] - parts[1][1] >= 16 and all(elements(data, begin, end) for _, begin, end in parts[2:])
    return False


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is one private key file of OpenSSH, whose counted strings fill it exactly."""
    name = b"openssh-key-v1\0"
    if not data.startswith(name):
        return False
    at, strings, keys = len(name), 0, 1
    while at < len(data):
        number = int.from_bytes(data[at: at + 4])
        at += 4
        if strings == 3 and keys == 1:  # the number of public keys stands between the options and the keys
            keys, strings = number + 1, 4
            if not number:
                return False
            continue
        at += number
        strings += 1
    return at == len(data) and strings == 4 + keys


def _decoded(text: str) -> bytes:
    text = text.rstrip("=")
    return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3))


def _key_length(text: str) -> int:
    """How many characters from the start of base64 ``text`` hold a private key; 0 if none does."""
    places = [m.end() for m in LETTER.finditer(text) if m[1]]
    letters = "".join(text[place - 1] for place in places)
    if text.startswith("M"):
        size = whole_size(_decoded(letters[:12]))
        needed = -(-size * 8 // 6)
        if needed > len(letters) or not is_private_key(_decoded(letters[:needed])[:size]):
            return 0
    else:
        needed, data = len(letters), _decoded(letters)
        if not is_openssh_key(data) and not any(_key_length(inner[0]) for inner in ENCODED_KEY.finditer(data.decode("latin-1"))):
            return 0
    end = places[needed - 1]
    return end + len(re.match("=*", text[end:])[0])


def _is_signed_token(header: str, claims: str) -> bool:
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))) for part in (header, claims))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_in(text: str) -> list[tuple[int, int, int]]:
    """Secrets in ``text`` by their start: the start, the kind's place in ``KINDS``, and the end."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(m.start(), 3, m.start() + length) for m in ENCODED_KEY.finditer(text) if (length := _key_length(m[0]))]
    spans += [(m.start(), 3, m.end()) for m in HEX_KEY.finditer(text) if is_private_key(binascii.unhexlify(m[0]))]
    spans += [(m.start(), 4, m.end()) for m in SIGNED_TOKEN.finditer(text) if _is_signed_token(m[1], m[2])]
    return sorted(spans)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in each document: its id and ``secrets``, an array of ``start``, ``kind`` and ``end``, by start.

    ``assign`` is a value given to a name such as "password"; ``access`` an access key id of a cloud account;
    ``hex`` a long run of hexadecimal digits; ``key`` a private key, encoded in base64 or hexadecimal digits; and
    ``jwt`` a signed token. Places count code points from 0, and ends are exclusive. Of one kind none overlap,
    of several kinds they can. A null or empty text has no secrets; repeated rows and null ids are kept.
    """
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suspect = pc.match_substring_regex(batch.column(1), SUSPECT).fill_null(False).to_pylist()
            found = [[{"start": start, "kind": KINDS[number], "end": end} for start, number, end in find_in(text.as_py())] if look else []
                     for text, look in zip(batch.column(1), suspect)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["id", "secrets"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<start: long, kind: string, end: long>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_column)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each of the ``documents``: how many of the plain kinds, a checksum of those, and all places."""
    plain = F.filter("secrets", lambda s: s["kind"].isin(*PLAIN_KINDS))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *map(number, PLAIN_KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
