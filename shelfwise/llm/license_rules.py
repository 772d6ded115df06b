"""The licenses that the signature rules know."""

# Phrases whose words stand one after the other, and their labels.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

# One license a line: label (its SPDX identifier or family in lower case) ; keyword that every match of the name holds ; pattern of
# its name in lower-case text ; page that holds its text, or "-".
LICENSES = r"""
0bsd ; bsd ; (?:0bsd|zero[- ]clause bsd) license ; opensource.org/licenses/0bsd
afl-3.0 ; academic ; academic free licen[sc]e,?(?: version| v\.?)? ?3(?:\.0)? ; opensource.org/licenses/afl-3.0
agpl-3.0 ; affero ; (?:gnu )?affero general public licen[sc]e(?:,? (?:version |v\.? ?)?3(?:\.0)?)? ; gnu.org/licenses/agpl-3.0
apache-1.1 ; apache ; apache(?: software)? licen[sc]e,?(?: version| v\.?)? ?1\.1 ; apache.org/licenses/license-1.1
apache-2.0 ; apache ; apache(?: software)? licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)? ; apache.org/licenses/license-2.0
agpl-3.0 ; agpl ; agpl[- ]?v?3(?:\.0)?(?:-only|-or-later|\+)? ; -
apsl-2.0 ; apple ; apple public source licen[sc]e ; opensource.org/licenses/apsl-2.0
artistic-1.0 ; artistic ; artistic licen[sc]e,?(?: version| v\.?)? ?1(?:\.0)? ; opensource.org/licenses/artistic-1.0
artistic-2.0 ; artistic ; artistic licen[sc]e(?:,?(?: version| v\.?)? ?2(?:\.0)?)? ; opensource.org/licenses/artistic-2.0
beerware ; beer ; beer-?ware licen[sc]e ; -
bsd ; bsd ; bsd(?:[- ]style)? licen[sc]e ; -
bsd ; redistribution ; redistributions of source code must retain the above copyright notice ; -
bsd-2-clause ; licen ; (?:simplified bsd|freebsd|(?:bsd )?(?:2|two)[- ]clause(?: bsd)?) licen[sc]e ; opensource.org/licenses/bsd-2-clause
bsd-3-clause ; licen ; (?:(?:new|revised|modified) bsd|(?:bsd )?(?:3|three)[- ]clause(?: bsd)?) licen[sc]e ; opensource.org/licenses/bsd-3-clause
bsd-4-clause ; licen ; (?:original bsd|(?:bsd )?(?:4|four)[- ]clause(?: bsd)?) licen[sc]e ; -
bsl-1.0 ; boost ; boost software licen[sc]e ; boost.org/license_1_0.txt
busl-1.1 ; business ; business source licen[sc]e ; mariadb.com/bsl11
cc0-1.0 ; cc0 ; cc0(?: 1\.0)?(?: universal)? ; creativecommons.org/publicdomain/zero/1.0
cc-by-2.0 ; 2.0 ; (?:cc[- ]by|creative commons attribution)[- ]2\.0 ; creativecommons.org/licenses/by/2.0
cc-by-2.5 ; 2.5 ; (?:cc[- ]by|creative commons attribution)[- ]2\.5 ; creativecommons.org/licenses/by/2.5
cc-by-3.0 ; 3.0 ; (?:cc[- ]by|creative commons attribution)[- ]3\.0 ; creativecommons.org/licenses/by/3.0
cc-by-4.0 ; 4.0 ; (?:cc[- ]by|creative commons attribution)[- ]4\.0 ; creativecommons.org/licenses/by/4.0
cc-by-sa-2.0 ; 2.0 ; cc[- ]by[- ]sa[- ]2\.0 ; creativecommons.org/licenses/by-sa/2.0
cc-by-sa-2.5 ; 2.5 ; cc[- ]by[- ]sa[- ]2\.5 ; creativecommons.org/licenses/by-sa/2.5
cc-by-sa-3.0 ; 3.0 ; cc[- ]by[- ]sa[- ]3\.0 ; creativecommons.org/licenses/by-sa/3.0
cc-by-sa-4.0 ; 4.0 ; cc[- ]by[- ]sa[- ]4\.0 ; creativecommons.org/licenses/by-sa/4.0
cc-by-nc-3.0 ; 3.0 ; cc[- ]by[- ]nc[- ]3\.0 ; creativecommons.org/licenses/by-nc/3.0
cc-by-nc-4.0 ; 4.0 ; cc[- ]by[- ]nc[- ]4\.0 ; creativecommons.org/licenses/by-nc/4.0
cc-by-nd-3.0 ; 3.0 ; cc[- ]by[- ]nd[- ]3\.0 ; creativecommons.org/licenses/by-nd/3.0
cc-by-nd-4.0 ; 4.0 ; cc[- ]by[- ]nd[- ]4\.0 ; creativecommons.org/licenses/by-nd/4.0
cc-by-nc-sa-3.0 ; 3.0 ; cc[- ]by[- ]nc[- ]sa[- ]3\.0 ; creativecommons.org/licenses/by-nc-sa/3.0
cc-by-nc-sa-4.0 ; 4.0 ; cc[- ]by[- ]nc[- ]sa[- ]4\.0 ; creativecommons.org/licenses/by-nc-sa/4.0
cc-by-nc-nd-4.0 ; 4.0 ; cc[- ]by[- ]nc[- ]nd[- ]4\.0 ; creativecommons.org/licenses/by-nc-nd/4.0
cc-by ; creative ; creative commons attribution(?: licen[sc]e)? ; -
cc-by-sa ; creative ; creative commons attribution[- ]share[- ]?alike(?: licen[sc]e)? ; -
cc-by-nc ; creative ; creative commons attribution[- ]non[- ]?commercial(?: licen[sc]e)? ; -
cc-by-nd ; creative ; creative commons attribution[- ]no[- ]?deriv(?:ative)?s(?: licen[sc]e)? ; -
cddl-1.0 ; development ; common development and distribution licen[sc]e(?:,?(?: version| v\.?)? ?1\.0)? ; opensource.org/licenses/cddl-1.0
cddl-1.1 ; development ; common development and distribution licen[sc]e,?(?: version| v\.?)? ?1\.1 ; -
cecill-2.1 ; cecill ; cecill(?: free software)? licen[sc]e(?: agreement)? ; cecill.info/licences/licence_cecill_v2.1
cpal-1.0 ; common ; common public attribution licen[sc]e ; opensource.org/licenses/cpal-1.0
cpl-1.0 ; common ; common public licen[sc]e ; opensource.org/licenses/cpl-1.0
curl ; curl ; curl licen[sc]e ; curl.se/docs/copyright.html
ecl-2.0 ; educational ; educational community licen[sc]e ; opensource.org/licenses/ecl-2.0
efl-2.0 ; eiffel ; eiffel forum licen[sc]e ; opensource.org/licenses/efl-2.0
elastic-2.0 ; elastic ; elastic licen[sc]e(?:,?(?: version| v\.?)? ?2(?:\.0)?)? ; elastic.co/licensing/elastic-license
epl-1.0 ; eclipse ; eclipse public licen[sc]e(?:,?(?: version| v\.?| -)*? ?v?1\.0)? ; eclipse.org/legal/epl-v10.html
epl-2.0 ; eclipse ; eclipse public licen[sc]e,?(?: version| v\.?| -)*? ?v?2\.0 ; eclipse.org/legal/epl-2.0
eupl-1.1 ; european ; european union public licen[sc]e,?(?: version| v\.?)? ?1\.1 ; -
eupl-1.2 ; european ; european union public licen[sc]e(?:,?(?: version| v\.?)? ?1\.2)? ; joinup.ec.europa.eu/collection/eupl
ftl ; freetype ; freetype(?: project)? licen[sc]e ; -
gfdl-1.3 ; documentation ; gnu free documentation licen[sc]e(?:,?(?: version| v\.?)? ?1\.3)? ; gnu.org/licenses/fdl-1.3
gpl-1.0 ; general ; gnu general public licen[sc]e,?(?: version| v\.?)? ?1(?:\.0)? ; gnu.org/licenses/gpl-1.0
gpl-2.0 ; general ; gnu general public licen[sc]e,?(?: version| v\.?)? ?2(?:\.0)? ; gnu.org/licenses/gpl-2.0
gpl-3.0 ; general ; gnu general public licen[sc]e,?(?: version| v\.?)? ?3(?:\.0)? ; gnu.org/licenses/gpl-3.0
gpl-2.0 ; gpl ; gpl[- ]?v?2(?:\.0)?(?:-only|-or-later|\+)? ; -
gpl-3.0 ; gpl ; gpl[- ]?v?3(?:\.0)?(?:-only|-or-later|\+)? ; -
hpnd ; historical ; historical permission notice and disclaimer ; opensource.org/licenses/hpnd
icu ; icu ; icu licen[sc]e ; -
ijg ; jpeg ; independent jpeg group licen[sc]e ; -
imlib2 ; imlib ; imlib2 licen[sc]e ; -
ipa ; font ; ipa font licen[sc]e ; opensource.org/licenses/ipa
isc ; isc ; isc licen[sc]e ; opensource.org/licenses/isc
isc ; fee ; permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted ; -
lgpl-2.0 ; library ; gnu library general public licen[sc]e ; gnu.org/licenses/lgpl-2.0
lgpl-2.1 ; lesser ; (?:gnu )?lesser general public licen[sc]e,?(?: version| v\.?)? ?2\.1 ; gnu.org/licenses/lgpl-2.1
lgpl-3.0 ; lesser ; (?:gnu )?lesser general public licen[sc]e(?:,?(?: version| v\.?)? ?3(?:\.0)?)? ; gnu.org/licenses/lgpl-3.0
lgpl-2.1 ; lgpl ; lgpl[- ]?v?2\.1(?:-only|-or-later|\+)? ; -
lgpl-3.0 ; lgpl ; lgpl[- ]?v?3(?:\.0)?(?:-only|-or-later|\+)? ; -
lppl-1.3c ; latex ; latex project public licen[sc]e ; latex-project.org/lppl
libpng ; libpng ; libpng licen[sc]e ; libpng.org/pub/png/src/libpng-license.txt
mit ; mit ; mit licen[sc]e ; opensource.org/licenses/mit
mit ; free of charge ; permission is hereby granted, free of charge, to any person obtaining a copy ; -
mit-0 ; attribution ; mit no attribution(?: licen[sc]e)? ; -
mpl-1.1 ; mozilla ; mozilla public licen[sc]e,?(?: version| v\.?)? ?1\.1 ; mozilla.org/mpl/1.1
mpl-2.0 ; mozilla ; mozilla public licen[sc]e(?:,?(?: version| v\.?)? ?2\.0)? ; mozilla.org/mpl/2.0
ms-pl ; microsoft ; microsoft public licen[sc]e ; opensource.org/licenses/ms-pl
ms-rl ; microsoft ; microsoft reciprocal licen[sc]e ; opensource.org/licenses/ms-rl
mulanpsl-2.0 ; mulan ; mulan permissive software licen[sc]e ; license.coscl.org.cn/mulanpsl2
ncsa ; ncsa ; (?:university of illinois/)?ncsa open source licen[sc]e ; opensource.org/licenses/ncsa
odbl-1.0 ; database ; open (?:data commons open )?database licen[sc]e ; opendatacommons.org/licenses/odbl
odc-by-1.0 ; data ; open data commons attribution licen[sc]e ; opendatacommons.org/licenses/by
ofl-1.1 ; font ; (?:sil )?open font licen[sc]e ; scripts.sil.org/ofl
openssl ; openssl ; openssl licen[sc]e ; openssl.org/source/license.html
osl-3.0 ; open ; open software licen[sc]e ; opensource.org/licenses/osl-3.0
php-3.01 ; php ; php licen[sc]e ; php.net/license/3_01.txt
postgresql ; postgresql ; postgresql licen[sc]e ; opensource.org/licenses/postgresql
psf-2.0 ; psf ; psf licen[sc]e ; -
psf-2.0 ; python ; python(?: software foundation)? licen[sc]e ; docs.python.org/3/license.html
public-domain ; public domain ; (?:dedicated to|placed in(?:to)?|released into) the public domain ; -
ruby ; ruby ; ruby licen[sc]e ; ruby-lang.org/en/about/license.txt
sspl-1.0 ; server ; server side public licen[sc]e ; mongodb.com/licensing/server-side-public-license
unicode-dfs-2016 ; unicode ; unicode licen[sc]e(?: agreement)? ; unicode.org/copyright.html
unlicense ; unlicense ; (?:the )?unlicense ; unlicense.org
upl-1.0 ; universal ; universal permissive licen[sc]e ; opensource.org/licenses/upl
vim ; vim ; vim licen[sc]e ; -
w3c ; w3c ; w3c (?:software (?:notice and )?)?licen[sc]e ; w3.org/consortium/legal/copyright-software
wtfpl ; wtfpl ; wtfpl ; wtfpl.net
x11 ; x11 ; x11 licen[sc]e ; -
zlib ; zlib ; zlib(?:/libpng)? licen[sc]e ; opensource.org/licenses/zlib
zpl-2.1 ; zope ; zope public licen[sc]e ; opensource.org/licenses/zpl-2.1
"""
