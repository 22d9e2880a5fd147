-- The headline industries of the retail feed, as published.
SELECT * FROM (VALUES
    ('20', 'Food retailing'),
    ('41', 'Clothing, footwear and personal accessory retailing'),
    ('42', 'Department stores'),
    ('43', 'Household goods retailing'),
    ('44', 'Other retailing'),
    ('45', 'Cafes, restaurants and takeaway food services')
) AS listed(code, name)
