SELECT upper(rtrim(product_code, ' ')) AS product_code,
       product_name,
       coalesce([word FOR word IN ['MICRO', 'MESO', 'MACRO'] IF contains(folded, word)][1], 'AUTRE')
           AS segment
FROM (SELECT *, translate(product_name, 'aceimors', 'ACEIMORS') AS folded FROM products)
