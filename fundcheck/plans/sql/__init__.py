"""Hand-written SQL stating what a job returns, for checking the Spark plans.

Each ``<job>.sql`` file is plain SQL over the tables registered as views
under their own names (``payment``, ``preprocessed``, ``extract_lines``,
``funding_rules``).  Files starting with ``_`` are shared fragments; a
``{{name}}`` placeholder is replaced by the text of ``name.sql``.  The SQL
is written independently of the rule objects so that a wrong rule cannot
agree with itself.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _raw(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def statement(name: str) -> str:
    """The SQL for ``name`` with its fragments filled in."""
    text = _raw(name)
    for _ in range(10):
        new = _PLACEHOLDER.sub(lambda m: _raw(m.group(1)), text)
        if new == text:
            return new.strip()
        text = new
    raise ValueError(f"fragments of {name} nest too deeply")


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))
