-- uses: page_cells
SELECT pos, key_name AS title_key, cell_text AS alt_title,
       (count(*) OVER (PARTITION BY pos))::INTEGER AS title_count
FROM page_cells
-- The keys under which a page gives the film's title in another language or script.
WHERE key_name IN (
    'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
    'Japanese', 'Literally', 'Mandarin', 'McCune–Reischauer', 'Original title', 'Polish',
    'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish')
