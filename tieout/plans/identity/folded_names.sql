-- Every name on either side that has a folded form, with that form.
-- uses: read_holder_positions, clean_persons
SELECT holder_name,
       upper(trim(regexp_replace(
           translate(holder_name, 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇáàâãäéèêëíìîïóòôõöúùûüç',
                                  'AAAAAEEEEIIIIOOOOOUUUUCAAAAAEEEEIIIIOOOOOUUUUC'),
           '[^A-Za-z0-9]+', ' ', 'g'))) AS folded
FROM (SELECT holder_name FROM read_holder_positions UNION SELECT holder_name FROM clean_persons)
WHERE folded <> ''
