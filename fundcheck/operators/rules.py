"""Rules as data: scope conditions on the source row, a code test on the target.

A rule selects a class of payments by conditions on source columns (whole
trimmed value, a character position, or the last character) and tests one
delimited segment of a target column against an expected code.  Rules compile
to plain Spark ``Column`` expressions, so any number of them share one scan and
one pairing.

The catalog phrases understood by :func:`parse_phrase` are those of the rule
table: ``''`` (no constraint), ``'a or b'`` / ``'F,G or H'`` (any of),
an optional leading ``'='`` and a leading ``'<>'`` (none of).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcheck.functions.strings import char_at, last_char, segment, trim_spaces

Resolver = Callable[[str], Column]

TYPE_COLUMN = "TransactionType"
CATEGORY_COLUMN = "TransactionCategory"
CODE_COLUMN = "TransactionCode"
FUNDING_COLUMN = "AccountFunding"


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogError(ValueError):
    """A rule catalog row that cannot be read, or a catalog that cannot run."""


@dataclass(frozen=True)
class Condition:
    """One scope test on a source column.

    ``accessor`` is ``'field'`` (the whole value), ``'char'`` (character
    ``position``, 1-based) or ``'last'`` (the final character).  The value is
    trimmed of ASCII spaces first when ``trim`` is set.  ``negate`` turns
    "is one of ``values``" into "is none of ``values``"; a NULL value meets
    neither.
    """

    column: str
    accessor: str
    values: tuple[str, ...]
    position: int = 0
    negate: bool = False
    trim: bool = True

    def __post_init__(self) -> None:
        if self.accessor not in ("field", "char", "last"):
            raise CatalogError(f"unknown accessor {self.accessor!r}")
        if self.accessor == "char" and self.position < 1:
            raise CatalogError("character positions count from 1")
        if not self.values:
            raise CatalogError("a condition needs at least one value")

    @property
    def attribute(self) -> tuple[str, str, int]:
        return (self.column, self.accessor, self.position)

    def sql(self, name: str | None = None) -> str:
        """The test as Spark SQL text over column ``name`` (default: its own)."""
        value = quote_name(name or self.column)
        if self.trim:
            value = f"trim({value})"
        if self.accessor == "char":
            value = f"substring({value}, {int(self.position)}, 1)"
        elif self.accessor == "last":
            value = f"substring({value}, -1, 1)"
        lits = ", ".join(quote_text(v) for v in self.values)
        test = f"{value} = {lits}" if len(self.values) == 1 else f"{value} IN ({lits})"
        return f"(NOT ({test}))" if self.negate else f"({test})"

    @property
    def derived_name(self) -> str:
        """Name of the column holding the accessed value (see ``derived_sql``)."""
        pos = self.position if self.accessor == "char" else 0
        return f"_v_{self.column}_{self.accessor}{pos}_{'t' if self.trim else 'r'}"

    def derived_sql(self) -> str:
        """The accessed value (trimmed, character or last) as SQL text."""
        value = quote_name(self.column)
        if self.trim:
            value = f"trim({value})"
        if self.accessor == "char":
            return f"substring({value}, {int(self.position)}, 1)"
        if self.accessor == "last":
            return f"substring({value}, -1, 1)"
        return value

    def test_sql(self) -> str:
        """The test over the derived column ``derived_name``."""
        value = quote_name(self.derived_name)
        lits = ", ".join(quote_text(v) for v in self.values)
        test = f"{value} = {lits}" if len(self.values) == 1 else f"{value} IN ({lits})"
        return f"(NOT ({test}))" if self.negate else f"({test})"

    def accessed(self, resolve: Resolver = F.col) -> Column:
        value = resolve(self.column)
        if self.trim:
            value = trim_spaces(value)
        if self.accessor == "char":
            return char_at(value, self.position)
        if self.accessor == "last":
            return last_char(value)
        return value

    def expr(self, resolve: Resolver | None = None) -> Column:
        if resolve is None:
            return F.expr(self.sql())
        value = self.accessed(resolve)
        test = value == self.values[0] if len(self.values) == 1 else value.isin(*self.values)
        return ~test if self.negate else test


@dataclass(frozen=True)
class Rule:
    """A numbered rule: scope conditions (ANDed) and the expected code.

    A pair in scope is flagged when segment ``segment`` of the untrimmed
    target ``field`` differs from ``code`` -- or, with ``flag_equal``, when it
    equals it.  NULL target values are never flagged.
    """

    number: int
    name: str
    code: str
    scope: tuple[Condition, ...]
    flag_equal: bool = False
    field: str = FUNDING_COLUMN
    segment: int = 3
    sep: str = "."

    def scope_sql(self) -> str:
        """The scope as Spark SQL text (conditions ANDed)."""
        return "(" + " AND ".join(c.sql() for c in self.scope) + ")" if self.scope else "true"

    def scope_test_sql(self) -> str:
        """The scope over derived columns (see :func:`derived_columns`)."""
        return "(" + " AND ".join(c.test_sql() for c in self.scope) + ")" if self.scope else "true"

    def scope_expr(self, resolve: Resolver | None = None) -> Column:
        if resolve is None:
            return F.expr(self.scope_sql())
        expr = F.lit(True)
        for cond in self.scope:
            expr = expr & cond.expr(resolve)
        return expr

    def violation_sql(self, name: str) -> str:
        """The code test over column ``name`` as SQL text; NULL for NULL."""
        found = f"split_part({quote_name(name)}, {quote_text(self.sep)}, {int(self.segment)})"
        op = "=" if self.flag_equal else "!="
        return f"({found} {op} {quote_text(self.code)})"

    def found(self, value: Column) -> Column:
        """The tested segment of a target value."""
        return segment(value, self.segment, self.sep)


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of rules, looked up by position or number."""

    name: str
    rules: tuple[Rule, ...]
    test_case: str = "status"  # last report field: 'status' or 'name'
    _by_number: dict = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        numbers = [r.number for r in self.rules]
        if len(set(numbers)) != len(numbers):
            raise CatalogError("rule numbers must be unique")
        self._by_number.update({r.number: r for r in self.rules})

    def __iter__(self):
        return iter(self.rules)

    def __len__(self) -> int:
        return len(self.rules)

    def rule(self, number: int) -> Rule:
        return self._by_number[number]


def derived_columns(rules: Iterable[Rule]) -> dict[str, str]:
    """Each distinct accessed value the rules test, as ``name -> SQL``.

    Computing these once per row, in a projection of their own, lets every
    scope test read a plain column instead of re-trimming and re-slicing the
    same text for each rule."""
    out: dict[str, str] = {}
    for r in rules:
        for c in r.scope:
            out.setdefault(c.derived_name, c.derived_sql())
    return out


# --------------------------------------------------------------------------
# Catalog phrases
# --------------------------------------------------------------------------

_TOKEN = re.compile(r"^[A-Za-z0-9_]+$")


def parse_phrase(text: str, single_char: bool) -> tuple[tuple[str, ...], bool] | None:
    """Read one catalog phrase into ``(values, negate)``; ``None`` if empty."""
    s = (text or "").strip()
    if s == "":
        return None
    negate = False
    if s.startswith("<>"):
        negate, s = True, s[2:].strip()
    elif s.startswith("="):
        s = s[1:].strip()
    tokens = [t for t in re.split(r"\s*,\s*|\s+or\s+", s)]
    if not tokens or any(not _TOKEN.match(t) for t in tokens):
        raise CatalogError(f"cannot read catalog phrase {text!r}")
    if single_char and any(len(t) != 1 for t in tokens):
        raise CatalogError(f"expected single characters in {text!r}")
    return tuple(tokens), negate


def rule_from_catalog(
    number: int,
    name: str,
    code: str,
    txn_type: str,
    txn_category: str,
    char7: str,
    char10: str,
    char18: str,
    last: str,
    flag_equal: bool = False,
) -> Rule:
    """Build a rule from one catalog row of phrases."""
    if not code or not _TOKEN.match(code):
        raise CatalogError(f"rule {number}: cannot read expected code {code!r}")
    spec = [
        (txn_type, TYPE_COLUMN, "field", 0, False),
        (txn_category, CATEGORY_COLUMN, "field", 0, False),
        (char7, CODE_COLUMN, "char", 7, True),
        (char10, CODE_COLUMN, "char", 10, True),
        (char18, CODE_COLUMN, "char", 18, True),
        (last, CODE_COLUMN, "last", 0, True),
    ]
    scope = []
    for phrase, column, accessor, position, single in spec:
        try:
            parsed = parse_phrase(phrase, single)
        except CatalogError as exc:
            raise CatalogError(f"rule {number} ({name}): {exc}") from None
        if parsed is not None:
            values, negate = parsed
            scope.append(Condition(column, accessor, values, position, negate))
    return Rule(int(number), str(name), str(code), tuple(scope), flag_equal)


# The payment rule catalog as shipped: rule number, rule name, expected
# segment-3 funding code, then the scope phrases for transaction type,
# transaction category, characters 7, 10 and 18 and the last character of the
# trimmed transaction code ('' means no constraint).
PAYMENT_CATALOG = (
    (1, "Regular_Payment", "R01", "A", "RECUR", "Z", "X", "", "<> F,G or H"),
    (2, "Tax_Free", "R03", "A", "RECUR", "", "X", "", "= F,G or H"),
    (3, "Convenience", "R04", "D", "RECUR", "", "N", "<>H", ""),
    (4, "Reimbursement", "R05", "A", "RECUR", "R", "X", "", "<> F,G or H"),
    (5, "Special", "R06", "A", "RECUR", "S", "X", "", "<> F,G or H"),
    (6, "Novated_Regular_Payment", "E01", "A", "RECUR", "Z", "N", "", "<> F,G or H"),
    (7, "Novated_Tax_Free", "E03", "A", "RECUR", "", "N", "", "= F,G or H"),
    (8, "Novated_Convenience", "E04", "D", "RECUR", "", "X or 0", "<>H", ""),
    (9, "Novated_Reimbursement", "E05", "A", "RECUR", "R", "N", "", "<> F,G or H"),
    (10, "Novated_Special", "E06", "A", "RECUR", "W or S", "N", "", "<> F,G or H"),
    (11, "H_Deduction", "MH1", "D or N", "RECUR", "", "", "H", ""),
)

# Checks 1 and 2 as the original job runs them, which differ from the
# catalog: both flag pairs whose code EQUALS R01; check 1 has no character-7
# test, and check 2 uses Regular_Payment's scope instead of Tax_Free's.
AS_RUN_DEVIATIONS = {
    1: ("Regular_Payment", "R01", "A", "RECUR", "", "X", "", "<> F,G or H"),
    2: ("Tax_Free", "R01", "A", "RECUR", "Z", "X", "", "<> F,G or H"),
}


def declared_rules() -> RuleSet:
    """The 11 catalog rules, each flagging codes that differ from its own."""
    return RuleSet("declared", tuple(rule_from_catalog(*row) for row in PAYMENT_CATALOG), "name")


def as_run_rules() -> RuleSet:
    """The 11 checks exactly as the original job computes them."""
    rules = []
    for row in PAYMENT_CATALOG:
        number = row[0]
        if number in AS_RUN_DEVIATIONS:
            rules.append(rule_from_catalog(number, *AS_RUN_DEVIATIONS[number], flag_equal=True))
        else:
            rules.append(rule_from_catalog(*row))
    return RuleSet("as_run", tuple(rules), "status")


CATALOG_COLUMNS = (
    "rule_no",
    "rule_name",
    "ttc",
    "txn_type",
    "txn_category",
    "char7",
    "char10",
    "char18",
    "last_char",
)


def rules_from_table(catalog: DataFrame, max_rules: int = 1000) -> RuleSet:
    """Read a rule catalog table (one row per rule) into a :class:`RuleSet`.

    The catalog is configuration, bounded by ``max_rules``; only that many
    rows plus one are ever brought to the Spark driver.
    """
    rows = catalog.select(*CATALOG_COLUMNS).orderBy("rule_no").take(max_rules + 1)
    if len(rows) > max_rules:
        raise CatalogError(f"the catalog holds more than {max_rules} rules")
    rules = []
    for r in rows:
        if r["rule_no"] is None:
            raise CatalogError("a catalog row has no rule number")
        rules.append(
            rule_from_catalog(
                r["rule_no"], r["rule_name"], r["ttc"], r["txn_type"], r["txn_category"],
                r["char7"], r["char10"], r["char18"], r["last_char"],
            )
        )
    return RuleSet("catalog", tuple(rules), "name")


# --------------------------------------------------------------------------
# Catalog self-check
# --------------------------------------------------------------------------


def _satisfiable(conds: Iterable[Condition]) -> bool:
    """Whether some value meets every condition on one attribute."""
    allowed: set[str] | None = None
    banned: set[str] = set()
    for c in conds:
        if c.negate:
            banned |= set(c.values)
        else:
            allowed = set(c.values) if allowed is None else allowed & set(c.values)
    if allowed is None:
        return True  # only exclusions of finitely many values
    return bool(allowed - banned)


def overlapping_rules(rules: Sequence[Rule]) -> list[tuple[int, int, bool]]:
    """Pairs of rules whose scopes some transaction could meet at once.

    Two rules overlap when, for every attribute, the values each allows
    intersect.  Returns ``(rule_a, rule_b, same_code)`` with ``rule_a <
    rule_b`` by number.
    """
    out = []
    ordered = sorted(rules, key=lambda r: r.number)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            attrs: dict[tuple, list[Condition]] = {}
            for c in a.scope + b.scope:
                attrs.setdefault(c.attribute, []).append(c)
            if all(_satisfiable(cs) for cs in attrs.values()):
                out.append((a.number, b.number, a.code == b.code))
    return out


def require_consistent(rules: Sequence[Rule]) -> None:
    """Refuse a catalog in which rules with different codes overlap."""
    clashes = [(a, b) for a, b, same in overlapping_rules(rules) if not same]
    if clashes:
        raise CatalogError(f"rules with different codes overlap: {clashes}")
