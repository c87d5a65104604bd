-- The 13 broad field labels and their short codes.
SELECT * FROM (VALUES ('01 Natural and Physical Sciences', 'nat_phys_sci'),
         ('02 Information Technology', 'info_tech'),
         ('03 Engineering and Related Technologies', 'engineering'),
         ('04 Architecture and Building', 'arch_build'),
         ('05 Agriculture, Environmental and Related Studies', 'agri_env'),
         ('06 Health', 'health'),
         ('07 Education', 'education'),
         ('08 Management and Commerce', 'mge_com'),
         ('09 Society and Culture', 'soc_cult'),
         ('10 Creative Arts', 'creat_art'),
         ('11 Food, Hospitality and Personal Services', 'food_hosp'),
         ('12 Mixed Field Programmes', 'mixed'),
         ('13 Non-award courses', 'non_award')) AS t(label, code)
