"""Expressions that read PostgreSQL text without parsing or running it.

Everything starts from :func:`mask`, which drops comments and writes string literals as ``'<hex>'`` and quoted names
as ``"<hex>"``. In masked text every keyword, parenthesis and semicolon is real and words are one space apart, so
patterns can be trusted; :func:`unmask` brings the literals back. "Code" below is masked text in lower case.
"""

import re
import string
from collections.abc import Iterable

from tallyrail.functions.expressions import quote, quote_all, struct
from tallyrail.functions.text import SPACE_PATTERN, normalize_whitespace, strip

# The words that name a kind of statement. The first four can also hide in a WITH definition.
WRITE_KINDS = ("insert", "update", "delete", "merge")
STATEMENT_KINDS = (
    *WRITE_KINDS,
    *"select truncate create alter drop grant revoke copy set begin commit rollback explain".split(),
)


def _negated_char_class(chars: Iterable[str]) -> str:
    """A character class that lists its exceptions one by one, which Java tests with one lookup, unlike ranges."""
    return "[^" + re.escape("".join(sorted(chars))) + "]"


# Every character beyond ASCII may be part of a name.
_SEPARATORS = set(string.whitespace + string.punctuation) - {"_", "$"}
_WORD_CHAR = _negated_char_class(_SEPARATORS)
_LETTER = _negated_char_class([*_SEPARATORS, "$", *string.digits])
_WORD = f"{_LETTER}{_WORD_CHAR}*+"
_WORD_START = f"(?<!{_WORD_CHAR})"
_WORD_END = f"(?!{_WORD_CHAR})"
_NAME = f'(?:{_WORD}|"[0-9a-f]*+")'
_DOLLAR_TAG = rf"\$(?:{_LETTER}{_negated_char_class([*_SEPARATORS, '$'])}*+)?\$"
# In an outline, this is all that remains of a pair of parentheses.
_MASKED_PARENS = r"\(++\)"
# A reserved word is only a name in "t.limit" and "AS limit". An AS that is itself such a name labels nothing.
_NOT_AFTER_QUALIFIER = rf"(?:(?<!\. ?)|(?<!(?:[^0-9]|{_LETTER}[0-9]{{1,62}})\. ?))"
_NOT_IDENTIFIER_CONTEXT = rf"{_NOT_AFTER_QUALIFIER}(?<!(?<! as|\.) as )"
_BEFORE_TABLE = f"(?:[ (]|(?:lateral|only){_WORD_END})*+"
_APOSTROPHE = quote("'")
# A comment without others inside, a literal, a quoted name, or a stretch of code. It must be a pattern's first group.
_CHUNK = "|".join(
    [
        r"--[^\r\n]*+",
        r"/\*(?:[^/*]++|/(?!\*)|\*(?!/))*+\*/",
        r"[eE]'(?:[^'\\]++|\\.|'')*+'",
        r"'(?:[^']++|'')*+'",
        rf"({_DOLLAR_TAG}).*?\2",
        r'"(?:[^"]++|"")*+"',
        rf"""(?:(?![eE]'){_WORD}|[^eE'"$/-]|-(?!-)|/(?!\*)|(?!{_DOLLAR_TAG})\$)++""",
    ]
)


def keyword_pattern(words: str) -> str:
    """A pattern for these alternatives where they stand as keywords."""
    return f"{_WORD_START}(?=(?:{words}){_WORD_END}){_NOT_IDENTIFIER_CONTEXT}(?:{words}){_WORD_END}"


def clean_reply(reply: str) -> str:
    """A model's reply without its Markdown code fence and its ``SQL:`` or ``Query:`` label. Null gives ''."""
    text = strip(f"coalesce({reply}, '')")
    for wrapping in (
        rf"(?i)\A```(?:sql)?{SPACE_PATTERN}*",
        r"```\z",
        rf"(?i)\A(?:sql|query){SPACE_PATTERN}*:",
    ):
        text = f"regexp_replace({text}, {quote(wrapping)}, '')"
    return strip(text)


def mask(sql: str) -> str:
    """Masked text without the semicolons at its ends; null if a quote or a comment is never closed."""
    # What no alternative closes is swallowed to the end of the text and comes out as an empty chunk.
    chunks = f"regexp_extract_all({_strip_nested_comments(sql)}, {quote(f'(?s)({_CHUNK})|.++')}, 1)"
    string_start = quote(rf"\A(?:[eE]?'|{_DOLLAR_TAG})")
    masked_chunks = f"""transform({chunks}, chunk -> CASE
        WHEN chunk = '' THEN NULL
        WHEN left(chunk, 2) IN ('--', '/*') THEN array(' ')
        WHEN startswith(chunk, '"') THEN array('"', hex(chunk), '"')
        WHEN chunk RLIKE {string_start} THEN array({_APOSTROPHE}, hex(chunk), {_APOSTROPHE})
        ELSE array(chunk) END)"""
    # Older servers read "1FROM t" as "1 FROM t", so such a keyword must not hide behind its number.
    glued_number = quote(
        rf"[0-9](?<!{_WORD_CHAR}[0-9])[0-9eE]*+(?=(?i:from|join|into|limit){_WORD_END})"
    )
    joined = f"regexp_replace(array_join(flatten({masked_chunks}), ''), {glued_number}, '$0 ')"
    return f"btrim({normalize_whitespace(joined)}, ' ;')"


def _strip_nested_comments(sql: str) -> str:
    """The text with a space for each comment that holds others, at any depth; null if one is never closed.

    Each step of the outer fold skips to the next such comment, and the inner fold counts its depth to find its end.
    """
    depth = "comment.depth + if(endswith(piece, '*/'), -1, 1)"
    longer = struct(depth=depth, length="comment.length + length(piece)")
    length = f"""aggregate(
        regexp_extract_all(tail, {quote(r"(?s)\G.*?(?:/\*|\*/)")}, 0), {struct(depth="0", length="0")},
        (comment, piece) -> if(comment.depth = 0 AND comment.length > 0, comment, {longer}),
        comment -> if(comment.depth = 0, comment.length, NULL))"""
    passed = "seen.done || left(seen.rest, length(seen.rest) - length(tail)) || ' '"
    onwards = struct(done=passed, rest=f"substr(tail, {length} + 1)")
    finished = struct(done="seen.done || seen.rest", rest="''")
    tail = f"regexp_replace(seen.rest, {quote(rf'(?s)\A({_CHUNK})*+')}, '')"
    step = f"transform(array({tail}), tail -> if(startswith(tail, '/*'), {onwards}, {finished}))[0]"
    return f"""aggregate(
        array_repeat(0, int((octet_length({sql}) - octet_length(replace({sql}, '/*'))) / 4)),
        {struct(done="''", rest=sql)},
        (seen, turn) -> if(seen.rest != '', {step}, seen),
        seen -> seen.done || seen.rest)"""


def unmask(masked: str) -> str:
    """Masked text with its literals and quoted names restored."""
    chunks = quote("""'[^']*'|"[^"]*"|[^'"]+""")
    restored = f"""if(left(chunk, 1) IN ({_APOSTROPHE}, '"'), {_decode_chunk("chunk")}, chunk)"""
    return f"array_join(transform(regexp_extract_all({masked}, {chunks}, 0), chunk -> {restored}), '')"


def shape(masked: str) -> str:
    """Masked text with empty strings and zeros for its literals, on which no rule depends. Quoted names stay."""
    digits = quote(f'[0-9](?<!{_WORD_CHAR}[0-9])(?<!"[0-9])[0-9]*+')
    return f"""regexp_replace(regexp_replace({masked}, {quote("'[^']*+'")}, {quote("''")}), {digits}, '0')"""


def is_balanced(code: str) -> str:
    """Whether every parenthesis is closed, and none before it is opened. False for null."""
    step = "CASE WHEN paren = '(' THEN depth + 1 WHEN depth > 0 THEN depth - 1 END"
    return f"aggregate(regexp_extract_all({code}, '[()]', 0), 0, (depth, paren) -> {step}) <=> 0"


def mask_parentheses(masked: str) -> str:
    """Text of the same length in which all that stands inside parentheses is overwritten with ``(``."""
    depth = "greatest(0, seen.depth + CASE left(piece, 1) WHEN '(' THEN 1 WHEN ')' THEN -1 ELSE 0 END)"
    step = struct(
        depth=depth,
        text=f"seen.text || if({depth} = 0, piece, repeat('(', length(piece)))",
    )
    start = struct(depth="0", text="''")
    return f"aggregate(split({masked}, '(?=[()])'), {start}, (seen, piece) -> {step}, seen -> seen.text)"


def extract_with_clause(outlined: str) -> str:
    """The WITH definitions at the start of an outline, or ''."""
    search_or_cycle = (
        rf"(?: search [^()]+? set {_NAME})?(?: cycle [^()]+? using {_NAME})?"
    )
    definition = rf" ?{_NAME} ?(?:{_MASKED_PARENS} ?)?as(?: not)?(?: materialized)? ?{_MASKED_PARENS}{search_or_cycle} ?"
    pattern = rf"(?i)\A{keyword_pattern('with')}(?: recursive{_WORD_END})?{definition}(?:,{definition})*+"
    return f"regexp_extract({outlined}, {quote(pattern)}, 0)"


def extract_cte_names(definitions: str) -> str:
    """The bare names that a lower-case :func:`with_clause` defines."""
    pattern = rf"(?:\Awith(?: recursive{_WORD_END})?|,) ?({_NAME}) ?(?:{_MASKED_PARENS} ?)?as{_WORD_END}"
    return normalize_identifiers(
        f"regexp_extract_all({definitions}, {quote(pattern)}, 1)"
    )


def strip_ctes(code: str) -> str:
    """A statement from its verb on, past any opening parentheses and WITH definitions."""
    rest = f"trim(LEADING '( ' FROM substr(head, length({extract_with_clause(mask_parentheses('head'))}) + 1))"
    levels = f"array_repeat(0, regexp_count({code}, 'with'))"
    step = f"(head, level) -> if(startswith(head, 'with'), {rest}, head)"
    return f"aggregate({levels}, trim(LEADING '( ' FROM {code}), {step})"


def classify_statement(body: str) -> str:
    """The kind of statement that code from :func:`after_definitions` begins with, in capitals, or ``OTHER``."""
    verb = quote(rf"\A{keyword_pattern('|'.join(STATEMENT_KINDS))}")
    return f"coalesce(nullif(upper(regexp_extract({body}, {verb}, 0)), ''), 'OTHER')"


def find_cte_writes(code: str) -> str:
    """The sorted kinds of the WITH bodies, at any depth, that change data."""
    definition = rf"(?:{keyword_pattern('with')}(?: recursive{_WORD_END})?|,) ?{_NAME} ?(?:\([^()]*+\) ?)?"
    bodies = quote(rf"{definition}as(?: not)?(?: materialized)? ?\((?=(.*+))")
    kinds = f"transform(regexp_extract_all({code}, {bodies}, 1), body -> {classify_statement(strip_ctes('body'))})"
    return f"sort_array(array_intersect({kinds}, array({quote_all(map(str.upper, WRITE_KINDS))})))"


def starts_with_select(code: str) -> str:
    return f"{code} RLIKE " + quote(rf"\A[( ]*+{keyword_pattern('select')}")


def has_into(code: str) -> str:
    return f"contains({code}, 'into') AND {code} RLIKE {quote(keyword_pattern('into'))}"


def find_function_calls(code: str, names: Iterable[str]) -> str:
    """Those of ``names`` that the code calls, sorted."""
    calls = (
        f"regexp_extract_all({code}, "
        + quote(rf'({_WORD_START}{_WORD}|"[0-9a-f]*+") ?\(')
        + ", 1)"
    )
    return f"sort_array(array_intersect({normalize_identifiers(calls)}, array({quote_all(names)})))"


def extract_table_references(code: str) -> str:
    """Every name that the code reads as a table, at any depth, as written (with schema prefix and masked quotes).

    The code is reduced to its landmarks: brackets, commas and clause keywords. A fold keeps one letter per open
    bracket: ``e`` inside an expression, ``q`` inside a query, ``f`` inside its FROM list. A name is a table if it
    follows a landmark that leaves ``f`` on top. That excludes the FROM of ``EXTRACT(MONTH FROM x)`` and the commas
    of a select list.
    """
    top = "right(seen.stack, 1)"
    below = "left(seen.stack, length(seen.stack) - 1)"
    opened = "length(mark) - length(replace(mark, '('))"
    name = (
        f"regexp_replace(mark, {quote('^(?:,|from|join|table)' + _BEFORE_TABLE)}, '')"
    )
    lists_table = f"""(startswith(mark, ',') AND {top} = 'f' OR startswith(mark, 'from') AND {top} != 'e'
                       OR startswith(mark, 'join') OR startswith(mark, 'table'))"""
    stack = f"""CASE WHEN mark IN ('(', '[') THEN seen.stack || 'e'
                     WHEN mark IN (')', ']') THEN {below}
                     WHEN startswith(mark, ',') OR contains(mark, 'from') THEN seen.stack || repeat('e', {opened})
                     WHEN mark IN ('select', 'with', 'delete', 'update') OR {top} = 'f' THEN {below} || 'q'
                     ELSE seen.stack END"""
    in_from_list = struct(
        stack=f"{below} || repeat('f', 1 + {opened})",
        names=f"seen.names || array({name})",
    )
    elsewhere = struct(stack=stack, names="seen.names")
    return f"""aggregate(
        {_extract_structural_tokens(code)},
        {struct(stack="'e'", names="CAST(array() AS array<string>)")},
        (seen, mark) -> if({lists_table}, {in_from_list}, {elsewhere}),
        seen -> array_distinct(array_remove(seen.names, '')))"""


def _extract_structural_tokens(code: str) -> str:
    """Brackets, clause keywords, and each comma, FROM, JOIN or TABLE together with the name that may follow it."""
    not_a_name = f"(?:select|from|join|on|where|group|order|limit|with|values|table|lateral|only|rows from){_WORD_END}"
    table = rf"(?!{not_a_name}){_NAME}(?: ?\. ?{_NAME})*+(?! ?\()"
    table_words = "from|join|table"
    query_start = "select|with(?! ordinality| time zone| ties)|delete|update"
    from_end = (
        "where|group by|having|window|order by|limit|offset|fetch|for|values|returning"
    )
    other_words = f"{query_start}|{from_end}|is (?:not )?distinct from"
    landmark = rf"[()\[\]]|(?:,|{keyword_pattern(table_words)}){_BEFORE_TABLE}(?:{table})?|{keyword_pattern(other_words)}"
    # Stepping over the text between landmarks word by word is about twice as fast as searching at every position.
    filler = "[" + re.escape("".join(sorted(_SEPARATORS - set("()[],")))) + "]"
    skipped = (
        f"(?:{filler}++|(?!(?:{table_words}|{other_words}){_WORD_END}){_WORD_CHAR}++)*+"
    )
    pattern = rf"{skipped}(?:({landmark})|{_WORD}|\z)"
    return f"array_remove(regexp_extract_all({code}, {quote(pattern)}, 1), '')"


def normalize_identifiers(names: str) -> str:
    """Distinct lower-case names without schema prefix and quotes."""
    last_parts = f"transform({names}, name -> trim(substring_index(name, '.', -1)))"
    inside_quotes = "CAST(unhex(substr(part, 4, length(part) - 6)) AS string)"
    bare = f"""if(startswith(part, '"'), lower(replace({inside_quotes}, '""', '"')), part)"""
    return f"array_distinct(transform({last_parts}, part -> {bare}))"


def extract_pagination_clauses(outlined: str) -> str:
    """The end of an outline from its first LIMIT, OFFSET, FETCH or FOR on, or ''."""
    return f"regexp_extract({outlined}, {quote('(?i)' + keyword_pattern('limit|offset|fetch|for') + '.*')}, 0)"


def extract_limit_part(paging: str, part: str) -> str:
    """What :func:`paging_clauses` holds ``before`` the keyword LIMIT, as its ``argument``, or ``after`` that."""
    pattern = rf"(?i)\A(.*?)(?:{keyword_pattern('limit')}(.*?)({keyword_pattern('offset|fetch|for')}.*)?)?\z"
    return f"regexp_extract({paging}, {quote(pattern)}, {('before', 'argument', 'after').index(part) + 1})"


def _decode_chunk(masked_chunk: str) -> str:
    return (
        f"CAST(unhex(substr({masked_chunk}, 2, length({masked_chunk}) - 2)) AS string)"
    )
