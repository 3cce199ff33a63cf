"""SQL for all matches of a pattern in a text, with their places."""

from __future__ import annotations

#: Matches whose lengths are added up together. A place then takes the sum of some blocks and of a part of
#: one, so the work for n matches grows with n * (n / BLOCK + BLOCK) / 2, not with the square of n.
BLOCK = 256


def matches(pattern: str, text: str = "text") -> str:
    """SQL for an array of all matches of a pattern that matches no empty text: value, start in code
    points, before (the text between it and the last match) and behind (up to the next). The pattern is in
    Java's syntax."""
    add = "0, (a, n) -> a + n"
    # Each array of one struct names its fields, so that they are computed once.
    return f"""transform(transform(transform(
        array(named_struct('found', regexp_extract_all({text}, r'{pattern}', 0), 'parts', split({text}, r'{pattern}', -1))),
        z -> named_struct('found', z.found, 'parts', z.parts,
            'lengths', transform(z.found, (v, i) -> char_length(z.parts[i]) + char_length(v)))),
        z -> named_struct('found', z.found, 'parts', z.parts, 'lengths', z.lengths,
            'blocks', transform(sequence(0, size(z.found) div {BLOCK}), b -> aggregate(slice(z.lengths, int(b) * {BLOCK} + 1, {BLOCK}), {add})))),
        z -> transform(z.found, (v, i) -> named_struct('value', v, 'before', z.parts[i], 'behind', z.parts[i + 1],
            'start', aggregate(slice(z.blocks, 1, int(i div {BLOCK})), {add}) + char_length(z.parts[i])
                + aggregate(slice(z.lengths, int(i div {BLOCK}) * {BLOCK} + 1, i % {BLOCK}), {add}))))[0]"""
