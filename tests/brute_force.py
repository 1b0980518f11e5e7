"""Slow, simple reference implementations of the library's logic that scan text sequentially."""

import bz2
import gzip
import io
import random
import string
import tarfile
import zlib
from itertools import combinations

_WORD_START = string.ascii_letters + "_"


def random_texts(parts, count, longest=12, seed=3):
    """Generate ``count`` strings by concatenating random elements of ``parts``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randrange(longest))) for _ in range(count)]


def _skip_characters(text, start, characters):
    while start < len(text) and text[start] in characters:
        start += 1
    return start


def _find_string_end(text, start):
    pos = start + 1
    while (pos := text.find("'", pos)) >= 0:
        if not text.startswith("''", pos):
            return pos + 1
        pos += 2
    return None


def _scan_token(text, pos):
    if text[pos] == "'" and (end := _find_string_end(text, pos)):
        return "string", end
    if text[pos] == '"' and '"' in text[pos + 1 :]:
        return "name", text.index('"', pos + 1) + 1
    if text.startswith("/*", pos) and "*/" in text[pos + 2 :]:
        return "comment", text.index("*/", pos + 2) + 2
    if text.startswith("--", pos):
        return "comment", (text + "\n").index("\n", pos)
    if (
        text[pos] == "$"
        and (end := _skip_characters(text, pos + 1, string.digits)) > pos + 1
    ):
        return "placeholder", end
    if text[pos] in _WORD_START:
        return "word", _skip_characters(text, pos, _WORD_START + string.digits + ".")
    if text[pos] in string.digits:
        end = _skip_characters(text, pos, string.digits)
        fraction_end = _skip_characters(text, end + 1, string.digits)
        has_fraction = text[end : end + 1] == "." and fraction_end > end + 1
        return "number", fraction_end if has_fraction else end
    return "blank" if text[pos] in string.whitespace else "other", pos + 1


def pieces(text):
    pos = 0
    while pos < len(text):
        kind, end = _scan_token(text, pos)
        yield kind, text[pos:end]
        pos = end


def tokens(text):
    normalized = []
    for kind, lexeme in pieces(text):
        if kind in ("blank", "comment"):
            continue
        token = (
            lexeme.lower()
            if kind == "word"
            else lexeme if kind in ("name", "other") else "?"
        )
        if token == "?" and normalized[-2:] == ["?", ","]:
            normalized.pop()
        else:
            normalized.append(token)
    return normalized[1:] if normalized[:1] == ["explain"] else normalized


def parameters(detail):
    bindings, pos = {}, 0
    while detail and (pos := detail.find("$", pos) + 1):
        digits_end = _skip_characters(detail, pos, string.digits)
        start = digits_end + 3
        if not 1 <= digits_end - pos <= 9 or detail[digits_end:start] != " = ":
            continue
        is_quoted = detail.startswith("'", start)
        end = _find_string_end(detail, start) if is_quoted else start + 4
        if end and (is_quoted or detail[start:end] == "NULL"):
            bindings.setdefault(int(detail[pos:digits_end]), detail[start:end])
            pos = end
    return bindings


def parse_csv_records(text):
    """Return each record's fields, or None for a record with an unterminated quote."""
    records = []
    fields = []
    value = None
    in_quotes = False
    pos = 0
    text += "\n"
    while pos < len(text):
        character = text[pos]
        if in_quotes and text.startswith('""', pos):
            value, pos = value + '"', pos + 1
        elif character == '"':
            value, in_quotes = value or "", not in_quotes
        elif in_quotes or character not in ",\n":
            value = (value or "") + character
        else:
            fields, value = [*fields, value], None
            if character == "\n":
                records = records + [fields] * (fields != [None])
                fields = []
        pos += 1
    return records + [None] * in_quotes


def parse_delivery(file_name, content):
    """Return ``(archive member, record)`` pairs, or None if the file is unreadable."""
    try:
        if file_name.endswith(".tbz2"):
            with tarfile.open(fileobj=io.BytesIO(bz2.decompress(content))) as archive:
                logs = [m for m in archive if m.isfile() and m.name.endswith(".csv")]
                files = [
                    (member.name, archive.extractfile(member).read()) for member in logs
                ]
        elif file_name.endswith(".csv.gz") and content:
            files = [(None, gzip.decompress(content))]
        elif file_name.endswith(".csv"):
            files = [(None, content)]
        else:
            return None
    except (EOFError, OSError, ValueError, tarfile.TarError, zlib.error):
        return None
    texts = [(member, data.decode(errors="replace")) for member, data in files]
    return [
        (member, fields) for member, text in texts for fields in parse_csv_records(text)
    ]


def connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def similar_pairs(sets, threshold):
    """Return the Jaccard similarity of each key pair that meets ``threshold``, in both orders."""
    similarities = {}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        union_size = len(set_a) + len(set_b) - overlap
        if (
            overlap
            and overlap * threshold.denominator >= union_size * threshold.numerator
        ):
            similarities[a, b] = similarities[b, a] = overlap / union_size
    return similarities
