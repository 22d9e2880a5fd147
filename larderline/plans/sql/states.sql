-- Australia's states and territories, in the order of their statistical region codes.
SELECT * FROM (VALUES
    ('1', 'NSW', 'New South Wales'),
    ('2', 'VIC', 'Victoria'),
    ('3', 'QLD', 'Queensland'),
    ('4', 'SA', 'South Australia'),
    ('5', 'WA', 'Western Australia'),
    ('6', 'TAS', 'Tasmania'),
    ('7', 'NT', 'Northern Territory'),
    ('8', 'ACT', 'Australian Capital Territory')
) AS listed(code, abbreviation, name)
