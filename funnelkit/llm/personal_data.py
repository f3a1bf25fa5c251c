"""Finds personal data in texts: fixed patterns, and a classifier taught by several weak labelers.

Patterns wider than the fixed ones propose further spans. Labelers that look at a span's form, at
lists of known words and at the words before it vote yes, no or not at all. Expectation
maximisation over the votes of the whole corpus estimates how far each labeler can be trusted,
and its verdicts train a logistic classifier that decides about each proposed span.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.frames import written
from funnelkit.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret", "id"]
FIXED = 4
LABELERS = ["form", "known_words", "context", "look_alike"]
YES, NO = 1, 2

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A secret's pattern begins at the key word in a setting's name. It takes the rest of the name even without a value,
# so that no name is read twice.
_PROPOSED = {
    "email": re.compile(r"\b[\w.+-]{1,64} ?[\[(]?(?:\bat\b|@)[\])]? ?[\w-]{1,63} ?(?:[\[(]?\bdot\b[\])]?|\.) ?[a-z]{2,12}\b", re.I),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,5}){1,4}(?![\w-])"),
    "secret": re.compile(r"(?:token|secret|passw|api_?key|access_?key)\w*+(?:\s{0,3}[=:]\s{0,3}[\"']?([^\s\"']{6,}+))?", re.I),
    "id": re.compile(r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?![\w-])"),
}
# Top-level domains and providers of mail, dialling prefixes, and names of settings that hold secrets.
_KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|de|fr|es|uk|io|info)$|gmail|yahoo|hotmail|outlook|mail", re.I),
    "phone": re.compile(r"^\(?0[1-9]|^\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-][0-9]{4}$"),
    "secret": re.compile(r"^(?:AKIA|ASIA|ghp_|gho_|sk-|xox[bp]-|eyJ)|^[0-9a-f]{32,}$"),
    "id": re.compile(r"^(?:DE|FR|ES|GB|IT|NL|AT|CH|BE)[0-9]{2}|^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
}
# Words that stand before such data in English, German, French and Spanish.
_CONTEXT = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel|write to|reach", re.I),
    "phone": re.compile(r"phone|call|tel|fax|mobile|cell|handy|anruf|appel|llam|whatsapp", re.I),
    "secret": re.compile(r"token|secret|passw|key|credential|login", re.I),
    "id": re.compile(r"ssn|social security|iban|account|konto|compte|cuenta|passport|ausweis", re.I),
}
# What looks alike but is not personal: dates, times, amounts, versions, placeholders.
_LOOK_ALIKE = {
    "email": re.compile(r"\b(?:look|be|is|was|are|and|the|of|in|all|not)\b", re.I),
    "phone": re.compile(r"^(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}|(?:19|20)[0-9]{2}[ /-](?:19|20)[0-9]{2})$|^[0-9]{1,3}(?:[ .][0-9]{3})+$"),
    "secret": re.compile(r"^(?:x+|\*+|\.+|<.*|\$.*|\{.*|your.*|none|null|true|false|example.*)$", re.I),
    "id": re.compile(r"^(?:123-45-6789|000)"),
}


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """The (start, kind, end) of mail and IP addresses, card and phone numbers, in this order."""
    found, upto = [], 0
    at = text.find("@")
    while at >= 0:
        start = upto + len(text[upto:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            upto = domain.end()
            found.append((start, 0, upto))
        else:
            # An address can't reach over an @, so the search goes on behind it.
            upto = at + 1
        at = text.find("@", upto)
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _votes(kind: str, value: str, before: str) -> list[int]:
    n = len(_digits(value))
    form = {"email": "@" in value, "phone": 9 <= n <= 12, "secret": len(set(value)) >= 8 and n > 0, "id": True}[kind]
    return [YES if form else NO, YES if _KNOWN[kind].search(value) else 0, YES if _CONTEXT[kind].search(before) else 0,
            NO if _LOOK_ALIKE[kind].search(value) else 0]


def _name_start(text: str, at: int) -> int:
    """Where the word around ``at`` begins."""
    while at and (text[at - 1].isalnum() or text[at - 1] == "_"):
        at -= 1
    return at


def _free(start: int, end: int, busy: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches from ``start`` to ``end`` that the sorted spans ``busy`` leave."""
    free = []
    for low, high in busy:
        if low >= end:
            break
        if low > start:
            free.append((start, low))
        start = max(start, high)
    return free + [(start, end)] * (start < end)


def proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[dict]:
    """Further spans that don't touch those ``taken``, each with a code of its kind and votes.

    A secret that holds taken spans is proposed as the stretches between them.
    """
    found, busy = [], sorted((s, e) for s, _, e in taken)
    starts = np.array([s for s, _ in busy])
    for kind, pattern in _PROPOSED.items():
        for m in pattern.finditer(text):
            start, end = m.span(pattern.groups)
            if start < 0:
                continue
            near = int(np.searchsorted(starts, end)) if busy else 0
            spans = [(start, end)]
            if any(e > start for _, e in busy[max(near - 4, 0):near]):
                if kind != "secret":
                    continue
                spans = _free(start, end, busy[max(int(np.searchsorted(starts, start)) - 4, 0):near])
            name = _name_start(text, m.start()) if kind == "secret" else m.start()
            code = KINDS.index(kind)
            for vote in _votes(kind, text[start:end], text[max(name - 30, 0):start]):
                code = 3 * code + vote
            found += [{"start": s, "kind": KINDS.index(kind), "end": e, "code": code} for s, e in spans]
    return found


def _spell(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(texts: pa.Array) -> pa.Array:
    """Fixed and proposed spans of each text, counted, hashed and listed."""
    rows = []
    for text in texts.to_pylist():
        fixed = fixed_spans(text or "")
        row = {f"n_{k}": sum(kind == i for _, kind, _ in fixed) for i, k in enumerate(KINDS[:FIXED])}
        row["base_sha256"] = hashlib.sha256(_spell(fixed).encode()).hexdigest()
        row["fixed"] = [{"start": s, "kind": k, "end": e, "code": -1} for s, k, e in fixed]
        row["proposed"] = proposed_spans(text or "", fixed)
        rows.append(row)
    span = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end", "code")]))
    return pa.array(rows, pa.struct([*[(f"n_{k}", pa.int64()) for k in KINDS[:FIXED]], ("base_sha256", pa.string()),
                                     ("fixed", span), ("proposed", span)]))


_SPAN = "array<struct<start: int, kind: int, end: int, code: int>>"
SCAN = f"struct<{', '.join(f'n_{k}: bigint' for k in KINDS[:FIXED])}, base_sha256: string, fixed: {_SPAN}, proposed: {_SPAN}>"


def decode(code: int) -> tuple[int, list[int]]:
    """The kind and the votes of a span's code."""
    votes = []
    for _ in LABELERS:
        code, vote = divmod(code, 3)
        votes.append(vote)
    return code, votes[::-1]


def estimate_truth(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each voting pattern marks personal data, by expectation maximisation.

    ``votes`` holds one pattern in each row and ``counts`` how many spans have it. Every labeler
    gets its own chances of saying yes, no or nothing about true and about false spans.
    """
    chance = np.clip(0.5 + 0.2 * ((votes == YES).sum(1) - 2 * (votes == NO).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(votes))
        yes, no = counts * chance, counts * (1 - chance)
        log_odds += np.log((yes.sum() + 1) / (no.sum() + 1))
        for labeler in votes.T:
            says = np.stack([labeler == v for v in range(3)], 1)
            # Before any evidence, a labeler is held to be right more often than wrong.
            if_true, if_false = yes @ says + [2, 3, 1], no @ says + [2, 1, 3]
            log_odds += np.log((if_true / if_true.sum()) / (if_false / if_false.sum()))[labeler]
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


def fit_classifier(codes: np.ndarray, counts: np.ndarray) -> list[int]:
    """The codes of those spans that a logistic classifier, taught by the estimated truth, accepts."""
    if not len(codes):
        return []
    kinds, votes = zip(*map(decode, codes.tolist()), strict=True)
    votes = np.array(votes)
    truth = estimate_truth(votes, counts)
    columns = [votes == YES, votes == NO, np.eye(len(KINDS))[list(kinds)]]
    rows = np.concatenate([*columns, np.ones((len(codes), 1))], 1).astype(float)
    weight, share = np.zeros(rows.shape[1]), counts / counts.sum()
    for _ in range(50):
        guess = 1 / (1 + np.exp(-rows @ weight))
        bend = (rows * (share * guess * (1 - guess))[:, None]).T @ rows + 1e-3 * np.eye(len(weight))
        weight += np.linalg.solve(bend, rows.T @ (share * (truth - guess)) - 1e-3 * weight)
    return codes[rows @ weight > 0].tolist()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as rows (doc_id, counts of each fixed kind, base_sha256, spans).

    ``spans`` is an array of (start, kind, end) in code points: all that the fixed patterns find
    and the proposed spans that the classifier accepts. A null text counts as empty; repeated rows
    give the same result. The votes reach the driver as counts of patterns, of which there are
    fewer than 500.
    """
    found = docs.select("doc_id", F.arrow_udf(scan, SCAN).asNondeterministic()(F.col("text").cast("string")).alias("s"))
    found = written(found.select("doc_id", "s.*"), "personal_data")
    counts = found.select(F.explode("proposed.code").alias("code")).groupBy("code").count().orderBy("code").collect()
    accepted = fit_classifier(np.array([r.code for r in counts], int), np.array([r["count"] for r in counts], float))
    more = F.filter("proposed", lambda s: s["code"].isin(accepted)) if accepted else F.filter("proposed", lambda _: F.lit(False))
    spans = F.transform(F.array_sort(F.concat("fixed", more)), lambda s: F.struct(
        s["start"].alias("start"), F.get(F.array(*map(F.lit, KINDS)), s["kind"]).alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS[:FIXED]], "base_sha256", spans.alias("spans"))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """The personal data in every document, as places in its text."""
    found = find_personal_data(read_table(spark, tables, "documents").select("doc_id", "text"))
    spelled = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return found.withColumn("spans", F.array_join(spelled, ","))
