"""DuckDB SQL that states what several reports return, for testing them.

Each ``NAME.sql`` file holds one query over views named ``order_lines``,
``articles`` and ``molecules``. Files that start with ``-- uses: refill_lines``
are the final SELECT over the common table expressions in
``refill_lines.sql`` (classified lines, history, refill features, trend
groups), which ``statement`` puts in front of them.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
BASE_MARKER = "-- uses: refill_lines"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "refill_lines")


def statement(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    if not text.startswith(BASE_MARKER):
        return text
    base = (HERE / "refill_lines.sql").read_text().rstrip().rstrip(",")
    body = text[len(BASE_MARKER):].lstrip("\n")
    # A body that opens with "name AS (" adds more common table expressions.
    code = re.sub(r"^(--[^\n]*\n)+", "", body)
    joiner = ",\n" if re.match(r"\w+ AS \(", code) else "\n"
    return f"{base}{joiner}{body}"
