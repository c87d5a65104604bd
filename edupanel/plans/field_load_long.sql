-- The wide field-load table unpivoted: 13 rows per provider-year, zeros kept.
WITH wide AS ({field_load_wide})
UNPIVOT wide ON nat_phys_sci, info_tech, engineering, arch_build, agri_env, health, education,
  mge_com, soc_cult, creat_art, food_hosp, mixed, non_award
INTO NAME bfoe VALUE eftsl
