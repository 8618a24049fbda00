-- uses: money_cells
SELECT pos,
       max(dollars) FILTER (key_name = 'Box office') AS box_office,
       max(dollars) FILTER (key_name = 'Budget') AS budget
FROM infoboxes LEFT JOIN money_cells USING (pos)
GROUP BY pos
