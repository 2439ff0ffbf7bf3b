-- What the formatted conversations must read back as, computed from the turns without any template.
WITH joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(concat(role, chr(10), text, chr(10)), '' ORDER BY turn NULLS LAST, role NULLS FIRST, text NULLS FIRST)
            AS lines,
        coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS loss
    FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
