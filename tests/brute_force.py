"""Plain-Python versions of the log reports, row by row, for comparison."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

MARKER = '{"payload":'
TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[^"\s]+')


def _no_repeats(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


STRICT = json.JSONDecoder(object_pairs_hook=_no_repeats, parse_constant=_no_constant, parse_int=str)


def _respelled(token):
    """A string with only the escapes it needs; half of a surrogate pair stays escaped."""
    if not token.startswith('"'):
        return token
    text = json.dumps(json.loads(token), ensure_ascii=False)
    return "".join(f"\\u{ord(c):04x}" if "\ud800" <= c <= "\udfff" else c for c in text)


def canonical_json(text, require_object=True):
    """The first JSON value of ``text``, token by token without the space between; None if malformed."""
    text = text.lstrip(" \t\n\r")
    try:
        value, end = STRICT.raw_decode(text)
    except ValueError:
        return None
    if require_object and not isinstance(value, dict):
        return None
    return "".join(map(_respelled, TOKEN.findall(text[:end])))


def member_text(text, path):
    """The member at ``path`` of compact JSON, cut out as written; strings without quotes, null as None."""
    for name in path:
        found, at = "null", 1
        while text[0] == "{" and text[at] != "}":
            key, at = STRICT.raw_decode(text, at)
            end = STRICT.raw_decode(text, at + 1)[1]
            if key == name:
                found = text[at + 1:end]
            at = end + (text[end] == ",")
        text = found
    return json.loads(text) if text[0] == '"' else None if text == "null" else text


def candidate(line: str) -> str | None:
    if line is None or MARKER not in line:
        return None
    start = line.index(MARKER)
    end = line.rfind("}")
    return line[start:end + 1] if end > start else ""


def parsed(text: str):
    return json.loads(text)


def payload(obj):
    found = obj.get("payload") if isinstance(obj, dict) else None
    return found if isinstance(found, dict) else None


def normalized(rows):
    """(line_id, message, obj) for every valid candidate."""
    for line_id, line in rows:
        cand = candidate(line)
        if cand is None:
            continue
        text = canonical_json(cand)
        if text is not None:
            yield line_id, text, parsed(text)


def with_id(rows):
    for line_id, text, obj in normalized(rows):
        body = payload(obj)
        if body is not None and "id" in body:
            yield line_id, text, member_text(text, ("payload", "id")), obj


def direction(obj):
    body = payload(obj)
    if "params" in body:
        return "IN"
    if "result" in body:
        return "OUT"
    return None


def msisdn(obj):
    body = payload(obj)
    params = body.get("params")
    session = params.get("session") if isinstance(params, dict) else None
    ident = session.get("id") if isinstance(session, dict) else None
    if not isinstance(ident, dict):
        return None
    kind, value = ident.get("type"), ident.get("value")
    if kind == "msisdn" and isinstance(value, str):
        return value
    return None


def extract(rows):
    return {text: (mid, obj) for _, text, mid, obj in with_id(rows)}


def dedupe(rows):
    kept = {}
    for text, (mid, obj) in extract(rows).items():
        d = direction(obj)
        if d is None:
            continue
        key = (d, mid)
        if key not in kept or text.encode() < kept[key][0].encode():
            kept[key] = (text, obj)
    return kept


def subscriber_report(rows):
    counts = Counter()
    for (d, _), (_, obj) in dedupe(rows).items():
        number = msisdn(obj) if d == "IN" else None
        if number is not None:
            counts[number] += 1
    return counts


def count_message_ids(rows):
    return Counter(mid for mid, _ in extract(rows).values())


def count_deduped_message_ids(rows):
    return Counter(mid for (_, mid) in dedupe(rows))


def unanswered(rows):
    seen = defaultdict(set)
    for d, mid in dedupe(rows):
        seen[mid].add(d)
    return {mid for mid, ds in seen.items() if "IN" in ds and "OUT" not in ds}


_ALPHABET = {c: i for i, c in enumerate(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")}
_ALPHABET["-"], _ALPHABET["_"] = 62, 63


def lenient_base64(text: str) -> bytes:
    """Decode six bits per known symbol, skipping others, stopping at '='."""
    bits, count, out = 0, 0, bytearray()
    for ch in text:
        if ch == "=":
            break
        if ch not in _ALPHABET:
            continue
        bits = (bits << 6) | _ALPHABET[ch]
        count += 6
        if count >= 8:
            count -= 8
            out.append((bits >> count) & 0xFF)
    return bytes(out)


def image(obj):
    params = payload(obj).get("params")
    img = params.get("image") if isinstance(params, dict) else None
    encoded = img.get("encoded") if isinstance(img, dict) else None
    return encoded if isinstance(encoded, str) else None
