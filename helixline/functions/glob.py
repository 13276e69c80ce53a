"""Translate key glob patterns (``*``, ``?``, ``[abc]``, ``[a-c]``, ``[^a]``, ``\\x``) to Java regexes."""

from __future__ import annotations

import re


def _class_char(ch: str) -> str:
    # Inside a Java character class these have meaning of their own and must be escaped.
    return "\\" + ch if ch in "\\[]&^-" else ch


def glob_to_regex(pattern: str) -> str:
    """A Java regex matching exactly the strings the glob matches, over the whole string."""
    out = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            out.append(re.escape(pattern[i + 1]))
            i += 2
        elif ch == "*":
            out.append("(?s:.*)")
            i += 1
        elif ch == "?":
            out.append("(?s:.)")
            i += 1
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] == "^"
            if negate:
                j += 1
            parts = []
            while j < n and pattern[j] != "]":
                if pattern[j] == "\\" and j + 1 < n:
                    parts.append(_class_char(pattern[j + 1]))
                    j += 2
                elif j + 2 < n and pattern[j + 1] == "-" and pattern[j + 2] != "]":
                    parts.append(_class_char(pattern[j]) + "-" + _class_char(pattern[j + 2]))
                    j += 3
                else:
                    parts.append(_class_char(pattern[j]))
                    j += 1
            if j >= n or not parts:
                # No closing bracket (or an empty class): the bracket is an ordinary character.
                out.append(re.escape("["))
                i += 1
                continue
            out.append("[" + ("^" if negate else "") + "".join(parts) + "]")
            i = j + 1
        else:
            out.append(re.escape(ch))
            i += 1
    return "\\A" + "".join(out) + "\\z"
