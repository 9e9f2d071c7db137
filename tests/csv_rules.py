"""A character-by-character reference CSV parser used to verify the Spark expressions."""

from lanewise.schema import REQUIRED_COLUMNS


def parse(text):
    """The records of a CSV text as lists of fields; None if a quote is never closed."""
    text = text.removeprefix("\ufeff")
    records = []
    fields = []
    field = ""
    line_start = 0
    state = "start"
    for pos, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return None
            state, field = ("closing", field) if char == '"' else (state, field + char)
        elif char == '"' and state in ("start", "closing"):
            state, field = "quoted", field + '"' * (state == "closing")
        elif char == ",":
            state = "start"
            fields = [*fields, field]
            field = ""
        elif char in ("\n", None):
            line = text[line_start:pos]
            if (line.removesuffix("\r") if char else line).strip(" \t"):
                records.append([*fields, field])
            state = "start"
            fields = []
            field = ""
            line_start = pos + 1
        elif text[pos : pos + 2] != "\r\n":
            state, field = "plain", field + char
    return records


def verdict(text):
    """Return a file's validation status, record count and missing required columns."""
    if text is None:
        return "unreadable", None, None
    records = parse(text)
    if records == []:
        return "empty", None, None
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "unparseable", None, None
    missing_columns = ",".join(sorted(set(REQUIRED_COLUMNS) - set(records[0])))
    return (
        (
            "header_only"
            if len(records) == 1
            else "missing_columns" if missing_columns else "ok"
        ),
        len(records) - 1,
        missing_columns,
    )
