-- Uses: slice_totals, printed_numbers
SELECT snapshot_id, slice_type, printed.slice_value,
       printf('Portefeuille de %s Md FCFA%s.', concat(billions),
              if(outstanding_prior_year IS NULL, '',
                 printf(', en %s de %s vs l''annee precedente',
                        if(sign(outstanding_change) * sign(outstanding_prior_year) < 0,
                           'baisse', 'hausse'),
                        concat(growth)))) AS activity_summary,
       printf('PAR 30 a %s%s.', concat(par30),
              if(par30_ratio_prior_year IS NULL, '',
                 printf(' ; la qualite du portefeuille %s par rapport a l''annee precedente',
                        if(coalesce(par30_amount / nullif(outstanding, 0), 0)
                               < par30_ratio_prior_year,
                           's''ameliore', 'se degrade')))) AS quality_summary,
       printf('Encours porte par %s gestionnaires ; %s de l''encours est detenu par des femmes.',
              concat(officer_count), concat(women)) AS clientele_summary
FROM printed_numbers AS printed JOIN slice_totals USING (snapshot_id, slice_type)
WHERE printed.slice_value IS NOT DISTINCT FROM slice_totals.slice_value
