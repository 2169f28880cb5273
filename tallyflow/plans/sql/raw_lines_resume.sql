-- uses: raw lines
-- Union of all runs of the raw job: each message's line once.
SELECT "partition", "offset", line FROM lines
