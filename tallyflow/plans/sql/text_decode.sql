-- uses: raw lines
-- Every transaction payload as UTF-8 text (batch form of the raw job).
SELECT "partition", "offset", line FROM lines
