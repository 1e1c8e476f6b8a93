"""A plain-Python statement of what the extraction jobs must return.

It walks each document with ``json`` (keeping key order and repeated keys),
one packet at a time, with no Spark. Tests run it over the small tables and
compare its rows with the Spark jobs' rows as multisets.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq

LIMIT = 4 * 1024 * 1024
SINCE = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)
VERTEX_SECTIONS = ("entity", "activity")
EDGE_SECTIONS = ("used", "wasGeneratedBy", "wasInformedBy", "wasDerivedFrom")
SRC_KEYS = ("prov:entity", "prov:informant", "prov:usedEntity")
DST_KEYS = ("prov:activity", "prov:informed", "prov:generatedEntity")
NET_TAG = "2000000000100000"


class Obj(list):
    """A JSON object as its ordered (key, value) pairs, repeats kept."""


class Num(str):
    """A JSON number kept as its shortest text."""


def _float(text):
    return Num(repr(float(text)))


def _int(text):
    return Num(str(int(text)))


def _reject(name):
    raise ValueError(name)


def load(text):
    return json.loads(text, object_pairs_hook=Obj, parse_float=_float, parse_int=_int,
                      parse_constant=_reject)


def read_messages(folder):
    return pq.read_table(f"{folder}/messages.parquet").to_pylist()


def b64(value):
    if value is None or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", value) or len(value) % 4:
        return None
    try:
        return base64.b64decode(value, validate=True)
    except (binascii.Error, ValueError):
        return None


def decode(value):
    raw = b64(value)
    if raw is None:
        return None, "bad_base64"
    d = zlib.decompressobj()
    try:
        out = d.decompress(raw, LIMIT + 1)
    except zlib.error:
        return None, "bad_zlib"
    if len(out) > LIMIT:
        return None, "too_large"
    if not d.eof:
        return None, "bad_zlib"
    text = out.decode("utf-8", "replace")
    try:
        parsed = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return None, "bad_json"
    if not isinstance(parsed, dict):
        return None, "bad_json"
    return text, None


def dedup(pairs):
    """Keep the last occurrence of each key, at its position."""
    last = {k: i for i, (k, _) in enumerate(pairs)}
    return [(k, v) for i, (k, v) in enumerate(pairs) if last[k] == i]


def compact(v):
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x)
                              for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(compact(x) for x in v) + "]"
    if isinstance(v, Num):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False)


def text_of(v):
    """Attribute text: strings as is, JSON null as 'null', the rest compact JSON."""
    if isinstance(v, str) and not isinstance(v, Num):
        return v
    return compact(v)


def is_str(v):
    return isinstance(v, str) and not isinstance(v, Num)


def topic_machine(topic, prefix="fleet/provenance"):
    if topic is None or not topic.startswith(prefix + "/"):
        return None
    seg = topic[len(prefix) + 1:]
    return seg if seg and "/" not in seg else None


def is_announcement(topic, prefix="fleet/machines"):
    return topic is not None and (topic == prefix or topic.startswith(prefix + "/"))


DATE = re.compile(r"([0-9]{4}):([0-9]{1,2}):([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def parse_date(v):
    if not is_str(v):
        if isinstance(v, Num):
            v = str(v)
        else:
            return None
    m = DATE.fullmatch(v)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()), tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def parse_machine(row):
    doc, err = decode(row["value"])
    if err:
        return None, None, err
    top = dedup(load(doc))
    ent = dict(top).get("entity")
    if not isinstance(ent, Obj) or not ent:
        return None, None, "missing_machine"
    key = ent[0][0]
    member = dict(dedup(ent))[key]
    if not isinstance(member, Obj):
        return key, None, "bad_date"
    at = parse_date(dict(dedup(member)).get("cf:date"))
    if at is None:
        return key, None, "bad_date"
    return key, at, None


class Oracle:
    def __init__(self, folder, since=SINCE):
        self.rows = read_messages(folder)
        self.since = since
        self.parsed = []
        for r in self.rows:
            if is_announcement(r["topic"]):
                m, at, err = parse_machine(r)
                self.parsed.append({"topic": r["topic"], "received_at": r["received_at"],
                                    "machine_id": m, "announced_at": at, "error": err})
        self.fresh = {}
        for p in self.parsed:
            if p["error"] is None and p["announced_at"] >= since:
                first, n = self.fresh.get(p["machine_id"], (p["announced_at"], 0))
                self.fresh[p["machine_id"]] = (min(first, p["announced_at"]), n + 1)
        self.provenance = [dict(r, machine_id=topic_machine(r["topic"]))
                           for r in self.rows if topic_machine(r["topic"]) is not None]
        self.routed = [r for r in self.provenance if r["machine_id"] in self.fresh]
        self.vertices, self.edges, self.rejects = [], [], []
        for r in self.routed:
            doc, err = decode(r["value"])
            if err:
                self.rejects.append((r["machine_id"], None, None, err))
                continue
            self._walk(r, load(doc))

    def _walk(self, r, doc):
        for section, body in dedup(doc):
            if section not in VERTEX_SECTIONS + EDGE_SECTIONS or not isinstance(body, Obj):
                continue
            for key, rec in dedup(body):
                if not isinstance(rec, Obj):
                    continue
                ents = dedup(rec)
                d = dict(ents)
                typ = d.get("prov:type")
                edge = section in EDGE_SECTIONS
                if section == "wasGeneratedBy":
                    sk, dk = ("prov:activity",), ("prov:entity",)
                    structural = {"prov:type", "prov:activity", "prov:entity"}
                elif edge:
                    sk, dk = SRC_KEYS, DST_KEYS
                    structural = {"prov:type", *SRC_KEYS, *DST_KEYS}
                else:
                    structural = {"prov:type"}
                attrs = tuple(sorted((k, text_of(v)) for k, v in ents if k not in structural))
                src = dst = None
                reason = None
                if edge:
                    sks = [k for k, _ in ents if k in sk]
                    dks = [k for k, _ in ents if k in dk]
                    src = d[sks[-1]] if sks else None
                    dst = d[dks[-1]] if dks else None
                    if src is None or src == "":
                        reason = "missing_src"
                    elif dst is None or dst == "":
                        reason = "missing_dst"
                if reason is None:
                    if typ is None or typ == "":
                        reason = "missing_type"
                    elif not attrs:
                        reason = "no_attributes"
                    elif not is_str(typ) or (edge and (not is_str(src) or not is_str(dst))):
                        reason = "not_string"
                mid, at = r["machine_id"], r["received_at"]
                if reason:
                    self.rejects.append((mid, section, key, reason))
                elif edge:
                    self.edges.append((mid, at, key, section, src, dst, typ, attrs))
                else:
                    self.vertices.append((mid, at, key, section, typ, attrs))


def key_fields(key, layout):
    """Decode an identifier with struct, as (fields..., error)."""
    raw = b64(key)
    minimum = {"object": 24, "network": 23, "relation": 20}[layout]
    if raw is None or len(raw) < minimum:
        return None
    b = raw.ljust(32, b"\0")
    def h(s, e):
        return b[s:e][::-1].hex()
    if layout == "object":
        return (h(0, 8), h(8, 16), h(16, 20), h(20, 24), h(24, 28))
    if layout == "relation":
        return (h(0, 8), h(8, 16), h(16, 20), h(20, 24))
    return (h(0, 8), h(8, 10), h(10, 14), h(14, 18), h(18, 20), h(20, 22), h(22, 23), h(23, 27))


def type_tag(key):
    raw = b64(key)
    if raw is None:
        return None
    return struct.unpack("<Q", raw.ljust(8, b"\0")[:8])[0].to_bytes(8, "big").hex()


def multiset(rows):
    return Counter(rows)
