SELECT * FROM identity_groups
