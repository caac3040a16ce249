-- Uses: clean_applications
SELECT DISTINCT ON (application_ref) *, count(*) OVER (PARTITION BY application_ref) AS versions
FROM clean_applications
WHERE application_ref IS NOT NULL
ORDER BY application_ref, validated_at DESC NULLS LAST,
         officer_code NULLS LAST, product_code NULLS LAST, member_code NULLS LAST
