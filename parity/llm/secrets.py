"""Finding and masking credentials in texts.

One automaton joins the rules' signs (how a secret of each kind begins or goes on). One
pass over a text's bytes tells which kinds can occur in it; only their exact patterns
then run over that text to place the spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from parity.llm.automaton import compile_rules
from parity.llm.batches import in_slices

# A private key runs to its END line, which no other BEGIN line may precede. Without one it
# runs to the end of its body: encryption headers, long runs of its characters and a last short one.
_GAP = r"""[\s\xa0\\"'>,;#|*]"""
_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----"
        rf"|(?:{_GAP}*(?:Proc-Type|DEK-Info): [^\n]*)*(?:{_GAP}*[A-Za-z0-9+/=]{{16,}})?(?:{_GAP}+[A-Za-z0-9+/=]{{16,}})*"
        rf"(?:{_GAP}+[A-Za-z0-9+/]+={{1,2}}(?![A-Za-z0-9+/=])|\r?\n[ \t]*[A-Za-z0-9+/]+(?=[ \t\r]*(?:\n|\Z)))?)")

# Kind, sign for the automaton, whether its case is ignored, exact pattern, group that is measured, its least length.
RULES = (
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""", True,
     r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]", False, r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16}", False, r"[0-9a-f]+", 0, 16),
    ("private_key", r"PRIVATE KEY-----", False, _KEY, 0, 0),
    ("repository_token", r"gh[pousr]_[A-Za-z0-9]", False, r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("chat_token", r"xox[abprs]-", False, r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    ("web_token", r"eyJ[A-Za-z0-9_-]", False, r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _finder(automaton) -> Callable[[str | None], list[tuple[int, int, str]]]:
    scan = automaton.scanner()
    # re.ASCII keeps the ignored case to A-Z.
    patterns = [re.compile(rule[3], re.ASCII) for rule in RULES]

    def find(text: str | None) -> list[tuple[int, int, str]]:
        possible = scan(text.encode()) if text else 0
        spans = []
        for number, (kind, _, _, _, group, least) in enumerate(RULES):
            if possible >> number & 1:
                spans += [(m.start(), number, m.end(), kind) for m in patterns[number].finditer(text)
                          if len(m[group]) >= least]
        return [(start, end, kind) for start, _, end, kind in sorted(spans)]

    return find


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with a column of the secrets' kinds and code-point spans, by start and then kind.

    A null or empty text has none. A column already named ``to`` is replaced.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules([rule[1:3] for rule in RULES]))
    docs = docs.drop(to)
    at = docs.columns.index(text)
    row = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    made: list = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not made:
            made.append(_finder(automaton.value))
        spans = [[{"kind": k, "start": s, "end": e} for s, e, k in made[0](t)] for t in batch.column(at).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(row))], [*batch.schema.names, to])

    schema = docs.selectExpr("*", f"cast(null as {SPANS}) as `{to}`").schema
    return docs.mapInArrow(in_slices(work), schema)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each secret replaced by ``<kind>``; overlapping secrets become one mark."""
    found = find_secrets(docs, text, "_secrets")
    # Folds over the spans: the text written so far and where in the source it ends.
    masked = f"""aggregate(_secrets, struct('' as done, 0 as at),
        (a, s) -> struct(
            if(s.start < a.at, a.done, concat(a.done, substring(`{text}`, a.at + 1, s.start - a.at), '<', s.kind, '>')) as done,
            greatest(a.at, s.end) as at),
        a -> concat(a.done, substring(`{text}`, a.at + 1)))"""
    names = [f"if(size(_secrets) = 0, `{text}`, {masked}) as `{text}`" if c == text else f"`{c}`" for c in docs.columns]
    return found.selectExpr(*names)
