-- Transaction messages with each value as UTF-8 text, every invalid byte sequence
-- replaced by U+FFFD (EF BF BD).  Values that are not valid UTF-8 are cut into
-- tokens over their hexadecimal text, in this order of preference: a valid
-- UTF-8 character; the longest start of a valid sequence that breaks off (one
-- replacement character); any other single byte (one replacement character).
--   lines   one row per distinct message: partition, offset, timestamp, line
-- Report queries are appended after this definition.
WITH msg AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_archive WHERE topic = 'transaction'
),
lines AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN value IS NULL THEN NULL
         WHEN try(decode(value)) IS NOT NULL THEN decode(value)
         ELSE decode(unhex(array_to_string(list_transform(
                regexp_extract_all(hex(value), '(?:[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F])|(?:E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?|F48[0-9A-F](?:[89AB][0-9A-F])?)|[0-9A-F]{2}'),
                lambda t: CASE WHEN regexp_full_match(t, '[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]') THEN t ELSE 'EFBFBD' END), '')))
    END AS line
  FROM msg
)
