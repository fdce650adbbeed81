-- Words too common in the catalog's descriptions to tell titles apart.
SELECT regexp_extract_all('
    across after again an and as at before between but by can every for from her his in into is it its must none
    not of on or seems show the their they this through to two under when while who with without', '\w+') AS stop_list
