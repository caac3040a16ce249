SELECT upper(rtrim(application_ref, ' ')) AS application_ref,
       upper(rtrim(officer_code, ' ')) AS officer_code,
       upper(rtrim(product_code, ' ')) AS product_code,
       upper(rtrim(member_code, ' ')) AS member_code,
       validated_at
FROM applications
