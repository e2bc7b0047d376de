-- Users currently starring each company, as the stream leaves them.
WITH p AS ({{favourite_popularity}}) SELECT code, users FROM p
