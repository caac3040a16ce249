-- Uses: activity_report, printed_numbers
SELECT snapshot_id, slice_type, printed.slice_value,
       concat(healthy, ' sain') AS healthy_label,
       if(outstanding_prior_year IS NULL, '',
          concat(if(outstanding_growth < 0, '▼', '▲'), ' ', growth, ' vs N-1')) AS growth_label,
       if(outstanding_growth < 0, '#B23A28', '#2F7D5B') AS growth_color
FROM printed_numbers AS printed JOIN activity_report USING (snapshot_id, slice_type)
WHERE printed.slice_value IS NOT DISTINCT FROM activity_report.slice_value
