-- uses: raw lines
-- Every message of topic transaction as one line of text.
SELECT "partition", "offset", line FROM lines
