-- Each money cell with the forms it shows before clean-up, and the amount found after it.
-- DuckDB has no lookahead, so the space before "million" or "billion" is marked as a tab instead.
-- uses: record_cells
WITH texts AS (
    SELECT *,
           '[\s\pZ\x0B\x85]' AS space,
           regexp_replace(flat_text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS last_bound,
           regexp_replace(last_bound, space, ' ', 'g') AS spaced,
           if(key_name = 'Budget', regexp_replace(spaced, '\[\d+\] *', '', 'g'), spaced) AS uncited,
           regexp_replace(uncited, ' ([mb]illion)', chr(9) || '\1', 'gi') AS cleaned,
           regexp_replace(regexp_replace(flat_text, space, ' ', 'g'),
                          ' ([mb]illion)', chr(9) || '\1', 'gi') AS uncleaned,
           '(\$\s*\d+\.?\d*\s*[mb]illi?on)' AS word_form,
           '(\$\s*\d{1,3}(?:[,.]\d{3})+)(?:[^\t]|$)' AS grouped_form
    FROM record_cells
    WHERE key_name IN ('Box office', 'Budget')
)
SELECT pos, file_id, element_no, key_name,
       regexp_matches(uncleaned, word_form, 'i') AS has_word,
       regexp_matches(uncleaned, grouped_form, 'i') AS has_grouped,
       regexp_extract(cleaned, word_form || '|' || grouped_form, 1, 'i') AS word,
       regexp_extract(cleaned, word_form || '|' || grouped_form, 2, 'i') AS grouped,
       TRY_CAST(regexp_replace(word || grouped, '[^0-9.]', '', 'g') AS DOUBLE)
           * CASE WHEN word = '' THEN 1 WHEN word ILIKE '%mill%' THEN 1e6 ELSE 1e9 END AS dollars
FROM texts
