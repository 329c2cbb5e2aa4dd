SELECT section_pos, section, generate_subscripts(keywords, 1)::INT AS keyword_pos,
       unnest(keywords) AS keyword
FROM (VALUES (1, '个险报表', ['gx', 'infor', 'weitou']),
             (2, '银保报表', ['bnk', 'yb', 'labor']),
             (3, '综合报表', ['all_p', 'all_d']),
             (4, '内勤报表', ['_nq_', 'AAA']),
             (5, '信息技术部', ['machine'])) rules (section_pos, section, keywords)
