WITH items AS (
    SELECT section_pos, item_pos, visits,
           url_encode(report_id).replace('%20', '+').replace('%2A', '*').replace('~', '%7E') AS id,
           title.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                .replace('"', '&quot;').replace(chr(39), '&#39;') AS escaped
    FROM ${report_directory}
)
SELECT section_pos, section, count(item_pos) AS links,
       concat('<h1>', section, '</h1><ul>',
              string_agg(E'\t\t<li><a href=''frameset?__report=report/' || id
                         || '.rptdesign'' target=''_blank''>' || escaped || '<em>访问量:' || visits
                         || E'</em></a></li>\n', '' ORDER BY item_pos),
              E'</ul>\n') AS html
FROM (SELECT DISTINCT section_pos, section FROM ${section_keywords})
LEFT JOIN items USING (section_pos)
GROUP BY section_pos, section
