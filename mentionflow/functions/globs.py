"""File-name glob patterns as regular expressions."""

from __future__ import annotations


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into an anchored Java regular expression.

    `*` matches any run of characters, `?` one character, `[...]` one
    character of a set or range (`[!...]` negates); every other character
    matches itself, case-sensitively.
    """
    out = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = pattern.find("]", i + 2 if pattern[i + 1 : i + 2] in ("!", "]") else i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c.isalnum():
            out.append(c)
        else:
            out.append("\\" + c)
        i += 1
    return "^" + "".join(out) + r"\z"
