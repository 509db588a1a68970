"""DuckDB spellings of the keyed draws, for SQL checks of generated values.

These mirror ``clickforge.functions.draws`` term by term, so a check query
can state in plain SQL which value every generated field must have.
"""

from __future__ import annotations


def digest(seed: int, salt: str, keys: list[str]) -> str:
    parts = ", ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"md5(concat_ws('|', {parts}))"


def draw(m: str) -> str:
    return f"CAST(concat('0x', substr({m}, 1, 8)) AS BIGINT)"


def uniform_int(m: str, lo: str | int, hi: str | int) -> str:
    return f"(CAST({lo} AS BIGINT) + {draw(m)} % (CAST({hi} AS BIGINT) - CAST({lo} AS BIGINT) + 1))"


def pick(m: str, options) -> str:
    items = ", ".join(f"'{o}'" for o in options)
    return f"([{items}])[CAST({draw(m)} % {len(options)} + 1 AS INTEGER)]"


def hex_id(m: str, prefix: str, width: str | int) -> str:
    return f"concat('{prefix}', substr({m}, 1, CAST({width} AS INTEGER)))"


def rounded_real(m: str, lo: int, hi: int, places: int) -> str:
    s = 10 ** places
    return (f"(CAST({lo * s} + ({draw(m)} * {(hi - lo) * s} + 2147483648) // 4294967296 AS DOUBLE)"
            f" / {s}.0)")


def numbered(m: str, prefix: str, lo, hi) -> str:
    return f"concat('{prefix}', CAST({uniform_int(m, lo, hi)} AS VARCHAR))"


def version(seed: int, salt: str, keys: list[str], ranges) -> str:
    parts = [f"CAST({uniform_int(digest(seed, f'{salt}.{i}', keys), lo, hi)} AS VARCHAR)"
             for i, (lo, hi) in enumerate(ranges)]
    return f"concat_ws('.', {', '.join(parts)})"


def mac(m: str) -> str:
    return "concat_ws(':', " + ", ".join(f"substr({m}, {2 * i + 1}, 2)" for i in range(6)) + ")"
