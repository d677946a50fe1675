"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module is a plain SQL statement over the
landed tables registered as views under their own names; tests run it and
compare its rows with the Spark job of the same name. A file whose first line
is ``-- uses: a, b`` reads the results of queries ``a`` and ``b`` by name; the
loader puts their SQL in front of it as common table expressions, so every
returned statement runs over the landed tables alone. Files under ``parts/``
are shared building blocks that other statements use by name; they are not
queries of their own.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_USES = "-- uses:"


def _raw() -> dict[str, str]:
    files = sorted(_HERE.glob("*.sql")) + sorted((_HERE / "parts").glob("*.sql"))
    return {p.stem: p.read_text() for p in files}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_USES):
        return []
    return [name.strip() for name in first[len(_USES):].split(",") if name.strip()]


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith(_USES)).strip().rstrip(";")


def _expand(name: str, raw: dict[str, str]) -> str:
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(raw[n]):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return _body(raw[name])
    ctes = ",\n".join(f"{dep} AS (\n{_body(raw[dep])}\n)" for dep in order)
    lines = _body(raw[name]).splitlines()
    comments = [line for line in lines if line.startswith("--")]
    statement = "\n".join(line for line in lines if not line.startswith("--")).strip()
    if statement[:5].upper() == "WITH ":
        return "\n".join(comments + [f"WITH {ctes},\n{statement[5:]}"])
    return "\n".join(comments + [f"WITH {ctes}", statement])


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in this folder, dependencies inlined."""
    raw = _raw()
    return {p.stem: _expand(p.stem, raw) for p in sorted(_HERE.glob("*.sql"))}
