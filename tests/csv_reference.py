"""A plain character-by-character CSV reader used as a brute-force reference in tests."""

from __future__ import annotations


def file_content(lines: list[str]) -> str:
    return "".join(line + "\n" for line in lines)


def read_records(lines: list[str]) -> list[list[str | None]]:
    """Records of a file given its lines: quoted fields, doubled quotes, CRLF, BOM, blank lines."""
    content = file_content(lines).replace("\r\n", "\n")
    if content.startswith("\ufeff"):
        content = content[1:]
    records: list[list[tuple[str, bool]]] = []
    fields: list[tuple[str, bool]] = []
    buf: list[str] = []
    quoted = in_quotes = started = False
    i, n = 0, len(content)
    while i < n:
        ch = content[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and content[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                in_quotes = False
            else:
                buf.append(ch)
            i += 1
            continue
        if ch == '"' and not buf and not quoted:
            in_quotes = quoted = started = True
        elif ch == ",":
            fields.append(("".join(buf), quoted))
            buf, quoted, started = [], False, True
        elif ch == "\n":
            if started or buf:
                fields.append(("".join(buf), quoted))
                records.append(fields)
            fields, buf, quoted, started = [], [], False, False
        else:
            buf.append(ch)
            started = True
        i += 1
    if started or buf or fields:
        fields.append(("".join(buf), quoted))
        records.append(fields)
    return [[None if (v == "" and not q) else v for v, q in rec] for rec in records]
